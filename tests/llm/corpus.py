"""Small synthetic test corpora and simple reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spinledger.llm.tokens import get_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id ids n_tokens score lang_pred count digest copies home words passages shard slot fingerprint term
    weight before payload component_id n_links kept source_id stretch offset start key load""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "WORD",
    "12345 !!! ...",
    "it's  we'LL don't\n\n\nI'd   go ,. a.b,c",
    "école ́ ÉCOLE İstanbul ΟΔΟΣ straße ǅ ﬁ",
    "no  break  em　\n wide\u0085 next  line \x1c\x00 nul",
    "漢字 かな 한국어 문장 हिन्दी भाषा 🙂 👩‍👩‍👧 ٣ ²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|>. <|endoftext|",
    "a" * 5000 + " " + "ab" * 3000 + "!" * 2000,
]


def generate_words(
    rng: random.Random, count: int, syllables: str = "ka lo mi ren tu sha vel dor in os"
) -> list[str]:
    """Generate random words in which any 5-gram is unlikely to repeat."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def build_edge_case_corpus(texts: Iterable[str | None] = ()) -> dict[int, str | None]:
    """Return `texts` plus edge cases, a duplicate pair and a very long text, keyed by negative, sparse and huge IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS, "twice the same", "twice the same"]
    return {3 * i - 7: text for i, text in enumerate(texts)} | {
        2**63 - 1: ". ".join(generate_words(random.Random(99), 40_000))
    }


def table(
    spark: SparkSession, texts: dict[int, str | None], untidy: bool = True
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns. `untidy` adds a null ID, duplicate row and duplicate ID."""
    rows = list(texts.items())
    if untidy and rows:
        doc_id, text = next(row for row in rows if row[1])
        rows += [(None, text), (doc_id, text), (doc_id, "")]
    random.Random(0).shuffle(rows)
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    labels = {node: node for node in node_ids}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def encode_with_reference_tokenizer(
    name: str, texts: dict[int, str | None]
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
