"""Small synthetic corpora and reference algorithms shared across tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordahead.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a" * 700,
    "ÉCOLE ΟΔΟΣ İstanbul straße é 😀😀 中文没有空格 x\u0085y\x1cz\x00",
    "tab\tform\x0cfeed\x0bvertical\r\nline",
]
# Intermediate and output column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row key id data node root bucket line lines kept removed spans score Rate size label ids "
    "licenses offset hash about anchors fingerprint token_ids decoded n_copies n_lines vector "
    "component_id payload sha256 length a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an ble chi do é fu ga hen is jo ka lu mor ñe os pra".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "xyé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition ``(doc_id, text)`` DataFrame with all conflicting columns added."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns).repartition(3)


def label_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
