"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "  It's   spaced\t\tout,\r\n\r\nisn't it?  ",
    "no break     wide　 gaps\x0b\x0cand\x1c\x85 controls\x00here",
    "ΟΔΟΣ İstanbul straße café ≮ 日本語の文章 한국어 문장 🙂🙂 ok",
    "1234567890 3.14 $$$ <|endoftext|> 'll've",
    "a" * 3000,
)

# Column names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "salt",
    "before",
    "rank",
    "slots",
    "plan",
    "winner",
    "shard",
    "key",
    "count",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows: edge cases, a very long text, duplicate rows and ids, a null id."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 60)
    rows = [(7 * index - 20, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2**40, random_text(rng, 60_000)),
        (100, duplicate_text),
        (100, duplicate_text),
        (101, duplicate_text),
    ]
    return rows + [
        (102, random_text(rng, 50)),
        (102, random_text(rng, 40)),
        (None, random_text(rng, 45)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Build a multi-partition documents DataFrame, padding omitted trailing columns with nulls."""
    padded_rows = [(*row, *[None] * (4 - len(row))) for row in rows]
    docs_df = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    extra_columns = (
        [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS] if clashing else []
    )
    return docs_df.selectExpr("*", *extra_columns)


def reference_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component. Edges index ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
