"""License scans: notice phrases, identifier tags and license expressions.

An Aho-Corasick automaton finds all notice phrases of a text in one pass over its
words, so case, punctuation and line breaks between the words do not matter. Where
it meets an identifier tag, the license expression behind the tag is parsed with the
shunting-yard algorithm and its and, or and with operators are evaluated.
"""

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.text import LOWER

#: Notice phrases and the license that each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that name a license.
MORE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "mozilla public license version 2 0": "mpl-2",
    "bsd 2 clause license": "bsd-2",
    "bsd 3 clause license": "bsd-3",
    "eclipse public license": "epl",
    "released under the unlicense": "unlicense",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution": "cc-by",
}
TAG = "spdx license identifier"
#: How much a license asks of those who pass the text on: 0 nothing to 1 not allowed. Others count as 0.5.
DEMANDS = {
    "mit": 0.1, "apache-2": 0.1, "bsd": 0.1, "bsd-2": 0.1, "bsd-3": 0.1, "isc": 0.1, "unlicense": 0.0, "cc0": 0.0, "cc-by": 0.2,
    "mpl": 0.4, "mpl-2": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "gpl-2": 0.7, "gpl-3": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9,
}
#: Identifiers that may stand behind a tag, as `license_name` gives them. References to a text of one's own also may.
KNOWN = frozenset(DEMANDS) | frozenset(
    "0bsd afl-1.1 afl-2.1 afl-3 agpl-1 agpl-3 apache-1 apache-1.1 apsl-1 apsl-2 artistic-1 artistic-2 blueoak-1 bsd-1 bsd-3-clear bsd-4 bsl-1 busl-1.1 "
    "cc-by-nc-nd cc-by-nc-sa cddl-1 cddl-1.1 cecill-2 cecill-2.1 cecill-b cecill-c cpl-1 curl ecl-2 efl-2 epl-1 epl-2 eupl-1.1 eupl-1.2 fsfap ftl "
    "gfdl-1.1 gfdl-1.2 gfdl-1.3 gpl-1 hpnd icu ijg imagemagick intel ipa ipl-1 lgpl-2 lgpl-2.1 lgpl-3 libpng lppl-1.3c mit-0 mpl-1 mpl-1.1 ms-pl ms-rl "
    "mulanpsl-2 ncsa npl-1.1 odbl-1 odc-by-1 ofl-1.1 openssl osl-1 osl-2.1 osl-3 pddl-1 php-3 php-3.01 postgresql psf-2 python-2 qpl-1 ruby sgi-b-2 "
    "sspl-1 tcl unicode-3 unicode-dfs-2016 upl-1 vim w3c wtfpl x11 zlib zpl-2.1".split()
)
_OWN_TEXT = re.compile(r"licenseref-[a-z0-9.-]+")
RESULT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
_FIELDS = [pa.field(n, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[t]) for n, t in map(str.split, RESULT.split(", "))]

#: Letters, digits and all bytes of non-ASCII characters are word bytes; others become spaces.
_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in LOWER)
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n*<>\"']*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]*[A-Za-z0-9+]")
_BINDING = {"or": 1, "and": 2, "with": 3}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, **PHRASES, TAG: None}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


_FINDER = _automaton()


def license_name(identifier: str) -> str:
    """The label of a license identifier: lower case, without `.0`, `-only`, `-or-later`, `-clause` and `+`."""
    name = re.sub(r"(-only|-or-later|-clause|\+)+$", "", identifier.lower())
    name = re.sub(r"^(cc-by(?:-[a-z]+)*|cc0)-[\d.]+$", r"\1", name)
    return re.sub(r"(\d)(\.0)+$", r"\1", name)


def read_expression(expression: str) -> tuple[list[str], float] | None:
    """The licenses of an expression and what it demands, or None where it is malformed.

    `a OR b` leaves the choice, so it demands the lesser; `a AND b` binds to both,
    so the greater; `a WITH exception` relaxes a by a tenth. AND binds before OR. The
    expression ends before the first word that is neither an operator nor a known identifier.
    """
    output, waiting, names = [], [], []

    def reduce() -> None:
        operator, right, left = waiting.pop(), output.pop(), output.pop()
        output.append({"or": min(left, right), "and": max(left, right), "with": max(0.0, left - 0.1)}[operator])

    operand_next = True
    try:
        for token in _TOKEN.findall(expression):
            word = token.lower()
            if word == "(" and operand_next:
                waiting.append(word)
            elif word == ")" and not operand_next:
                while waiting[-1] != "(":
                    reduce()
                waiting.pop()
            elif word in _BINDING and not operand_next:
                while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                    reduce()
                waiting.append(word)
                operand_next = True
            elif operand_next and word not in _BINDING and word != ")":
                excepted = bool(waiting) and waiting[-1] == "with"
                if not (re.search(r"-exception|-note$", word) if excepted else license_name(word) in KNOWN or _OWN_TEXT.fullmatch(word)):
                    if output and waiting and waiting[-1] != "(":
                        waiting.pop()  # "and" or "with" began the prose behind the expression
                        break
                    return None
                if excepted:
                    output.append(0.0)
                else:
                    names.append(license_name(token))
                    output.append(DEMANDS.get(names[-1], 0.5))
                operand_next = False
            elif not operand_next and word != "(":
                break  # prose behind the expression
            else:
                return None
        while waiting:
            reduce()
        return (names, output[0]) if len(output) == 1 and names else None
    except (IndexError, KeyError):
        return None


def scan_text(text: bytes) -> tuple:
    """Scan one UTF-8 text; the fields are those of `scan_licenses`."""
    words = text.translate(_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    places, base, labels, demands = [], set(), set(), []
    at = word = 0
    whole = joined.decode("latin-1")
    for end, (phrase, label) in _FINDER.iter(whole):
        if label is None:
            for expression in _EXPRESSION.findall(text.decode("utf-8")) if TAG not in labels else ():
                names, demand = read_expression(expression) or ([], None)
                labels.update(names)
                demands += [] if demand is None else [demand]
            labels.add(TAG)
            continue
        labels.add(label)
        demands.append(DEMANDS[label])
        if phrase in PHRASES:
            start = end - len(phrase) - 1
            if start < at:
                at = word = 0
            word, at = word + whole.count(" ", at, start), start
            places.append(word)
            base.add(label)
    labels.discard(TAG)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), max(demands, default=0.0)


def _scan(texts: pa.Array) -> pa.Array:
    rows = [scan_text(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(_FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], fields=_FIELDS)


def scan_licenses(text: Column) -> Column:
    """License notices of a text column, as a struct.

    `n_words` counts the words; `n_base` the places of the phrases in PHRASES, with
    `first_word` and `last_word` the smallest and largest of their first words (from
    0; null without any); `base_labels` and `labels` list the licenses of PHRASES and
    of all phrases and tags, distinct, sorted and joined by commas; `score` is what
    the strictest notice demands, 0 without one. A null counts as an empty text. Every row is
    scanned for itself and whole, so repeated rows give the same, and a table without rows gives none.
    """
    return F.arrow_udf(_scan, RESULT)(text)
