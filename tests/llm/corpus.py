"""Small test corpora. All text is synthetic."""

import io
import random
import re
import tracemalloc
from contextlib import redirect_stdout

from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key _key Digest score new_score n_tokens secrets piece_ids decoded fingerprint size place "
    "position kept queue target data _salt payload part odd.name"
).split()

_SYLLABLES = "an ba de eth fi gon ha is ju ka lo mé nor ou pre qui ra ste tü vo wh ya zen".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "  two  spaces   here ",
    "Ünïcödé İ ſ 漢字かな 🙂🙂     ﬁ Ａ",
    "nul \x00 <s> </s> <0x41> <unk>",
    "lines\r\nof;\r\ncode();\n\n\tindented",
    "=" * 700 + " " * 300 + "an" * 400,
]


def generate_text(seed, num_words=120):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def measure_peak_memory(func):
    """Return the peak bytes allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_shuffles(df, *columns):
    """Count the shuffles in the physical plan of ``df`` that include any of ``columns``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return sum(
        not set(columns).isdisjoint(re.findall(r"(\w+)#", names))
        for names in exchange_inputs
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    document_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, document_rows)


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows(long_text):
    """Return rows with null and duplicate ids, a duplicate row, edge-case texts and a long text."""
    return [
        (None, generate_text(1)),
        (7, generate_text(2)),
        (7, generate_text(2)),
        (7, generate_text(3)),
        (-1, long_text),
    ] + [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
