"""Small test tables of edge-case rows that conform to the schemas.

All of the data, including the corrupted text and the malformed models, is synthetic.
"""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wordahead.plans.tables import SCHEMAS

PRETRAINED_TABLES = ("bpe_ranks", "token_vectors", "model_weights")
NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 7, 22, tzinfo=UTC)
SENTENCE = "fo lisdem ma skaskrai fisatum foski woskum kisaki"

LINES = [
    None,
    "",
    " ",
    "                              ",
    "one",
    "aa bb cc dd ee fffff",
    "aa bb cc dd ee ffffff",
    "aa bb cc dd ee ffff😀",
    "aa bb cc dd ee f     ",
    "alpha  beta  gamma delta",
    "      leading spaces count",
    "a\tb c\u00a0d e\u2003f g\u0085h i\u2028j k\x0bl m\x0cn o\x1cp",
    "stray\r carriage \r returns\r\n and \n feeds in here\r",
    "\t\t\tx \t\t1 \u00a0\u00a0 \t\r\t\ty 12345 don't 'LL 'Re",
    'say "quoted" "" " a,b \\ \\" \\\\" #hash null NULL \\N',
    "<|endoftext|> is just text like all the rest",
    "e\u0301 é \ufeff \ufffd \uffff \U0001f600 漢字 שלום \x00 a\x00b \x01",
    "vouske hikam vouske! ta na ta na ta na ta na",
    SENTENCE,
    SENTENCE,
    " ".join(f"{word}{i % 7 or ''}" for i, word in enumerate(SENTENCE.split() * 40)),
]

LINE_ENDINGS = ["\n", "a\r", "a\r\n\r\n", "\n\ra\n\r"]
TEXT = "\n".join(line for line in LINES if line is not None).encode()
FILES = {
    "top level.txt": TEXT,
    "a/plain.txt": f"{SENTENCE}\nshort\n\n{SENTENCE}\n".encode(),
    "a/Zebra.txt": f"{SENTENCE}\r\n\r\n{SENTENCE}\r\rlast".encode(),
    "a/empty.txt": b"",
    "a/unreadable.txt": None,
    "a/～.txt": b"\n",
    "a/😀.txt": b"\r\n\r\n",
    "a/sub/deep/mark only": b"\xef\xbb\xbf",
    "a/sub/deep/two marks": b"\xef\xbb\xbf\xef\xbb\xbf"
    + SENTENCE.encode()
    + b"\n\xef\xbb\xbfx",
    "ab/latin1.txt": f"caf\xe9 {SENTENCE}\n".encode("latin-1"),
    "ab/cut.txt": SENTENCE.encode()
    + b" \xe2\x82 \xf0\x9f\x98\n\xed\xa0\x80 \xc0\x80 \xff\xe2",
    "odd [1]{x,y}/not zipped.gz": SENTENCE.encode(),
    "odd [1]{x,y}/*?%20+#=.txt": f"{SENTENCE} star".encode(),
    "key=value/time 12:30.txt": f"{SENTENCE} colon".encode(),
    "locked/only.txt": None,
}

DATASET_SPECS = [
    ("folder", "a", None, None),
    ("Folder", "a", None, None),
    ("", "odd [1]{x,y}", None, None),
    ("only subfolders", "a/sub", None, None),
    ("prefix", "a/su", None, None),
    ("slash", "a/", None, None),
    ("root", "", None, None),
    ("pattern", "a*", None, None),
    ("file as folder", "top level.txt", None, None),
    ("unreadable", "locked", None, None),
    ("invalid", "ab", None, None),
    ("named", "a", "plain.txt", None),
    ("named/missing", "gone", "x.txt", None),
    ("name only", None, "plain.txt", None),
    ("nothing", None, None, None),
    ("empty list", "a", "plain.txt", []),
    ("null list", None, None, [None]),
    (
        "list",
        "ab",
        None,
        ["top level.txt", None, "a", "a/./plain.txt", "a/*", "top level.txt"],
    ),
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    """Write synthetic edge-case tables plus the sample vocabulary, vectors and two valid models."""
    rng = np.random.default_rng(7)
    vectors = pq.read_table(sample_dir / "token_vectors.parquet").sort_by("token_id")
    matrix = np.array(vectors["embedding"].to_pylist())
    zero_token = int(np.flatnonzero(~matrix.any(axis=1))[0])
    weight_rows = pq.read_table(sample_dir / "model_weights.parquet").to_pylist()
    pretrained_rows = [
        tuple(row.values())
        for row in weight_rows
        if row["model_name"].startswith("next_")
    ]
    words = SENTENCE.split()
    tables = {
        "book_lines": _make_book_lines(),
        "documents": list(enumerate([*LINES, TEXT.decode(), *LINE_ENDINGS])),
        "text_files": [(path, content, START_TIME) for path, content in FILES.items()],
        "dataset_specs": DATASET_SPECS,
        "prompts": [
            (i, line, None) for i, line in enumerate([*LINES, " a", "a b c  "])
        ],
        "token_sentences": _make_token_sentences(rng, zero_token),
        "neighbor_requests": _make_neighbor_requests(rng, zero_token),
        "embeddings": _make_embeddings(rng),
        "word_probes": _make_word_probes(words),
        "training_stats": _make_training_stats(),
        "worker_weights": _make_worker_weights(),
        "model_weights": pretrained_rows + _make_small_models(rng),
    }
    return _write(sample_dir, output_dir, tables)


def write_empty_tables(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample vocabulary, vectors and models, and write all other tables empty."""
    return _write(
        sample_dir,
        output_dir,
        {name: [] for name in SCHEMAS if name not in PRETRAINED_TABLES},
    )


def _write(sample_dir: Path, output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        filename = f"{name}.parquet"
        if name in tables:
            schema = pq.read_schema(sample_dir / filename)
            rows = [dict(zip(schema.names, row)) for row in tables[name]]
            pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / filename)
        else:
            shutil.copyfile(sample_dir / filename, output_dir / filename)
    return str(output_dir)


def _make_book_lines() -> list[tuple]:
    rows = [
        (1, 3000 * i, line, START_TIME + timedelta(minutes=20 * i))
        for i, line in enumerate(LINES)
    ]
    rows += [
        (-5, -2, SENTENCE, START_TIME),
        (-5, 2**40, SENTENCE, START_TIME - timedelta(days=20_500)),
    ]
    rows += [
        (2**62, 0, SENTENCE, None),
        (3, 0, None, START_TIME),
        (4, 0, "      " + "x" * 20, START_TIME),
    ]
    return rows + [rows[-4]] * 12 + rows[5:12]


def _make_token_sentences(rng: np.random.Generator, zero_token: int) -> list[tuple]:
    valid = [
        rng.integers(256, 900, length).tolist() for length in (2, 5, 6, 9, 17, 150)
    ]
    edge_cases = [
        None,
        [],
        [7],
        [None],
        [5, None, -1, 4096, 100_000, 2**40, 9],
        [zero_token] * 6,
    ]
    with_gaps = [
        [300, 301, 302, 303, zero_token, None, 304, 305, 306, 307, 99_999, 100_000]
    ]
    sentences = valid + edge_cases + with_gaps + [valid[3]] * 8
    return [
        ((-1) ** i * i * 10**15, tokens, None) for i, tokens in enumerate(sentences)
    ]


def _make_neighbor_requests(rng: np.random.Generator, zero_token: int) -> list[tuple]:
    vector = rng.normal(size=10).tolist()
    requests = [
        (token, None, None)
        for token in (0, 5, 5, 99_999, 100_000, -1, zero_token, None)
    ]
    requests += [(None, vector, k) for k in (1, 7, 8, 300, 0, -3, None)]
    requests += [
        (None, invalid, 3)
        for invalid in ([], vector[:9], [*vector, 1.0], [0.0] * 10, [-0.0] * 10)
    ]
    requests += [
        (None, [invalid, *vector[1:]], 3) for invalid in (None, NAN, INF, -INF)
    ]
    requests += [(5, vector, 2), (100_000, vector, 2), (None, [0.0] * 10, 40)]
    return [(i, *request, None) for i, request in enumerate(requests)]


def _make_embeddings(rng: np.random.Generator) -> list[tuple]:
    vectors_2d = [
        [1.0, 0.0],
        [2.0, 0.0],
        [3.0, 4.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [0.0, 0.0],
        [1e30, 1e30],
    ]
    invalid_vectors = [None, [], [1.0, None], [NAN, 1.0], [INF, 1.0]]
    vectors_3d = [[1.0, 2.0, 3.0]] * 9 + rng.normal(size=(9, 3)).tolist()
    vectors = vectors_2d + invalid_vectors + [[5.0]] + vectors_3d
    return [((-1) ** i * i * 10**12, vector) for i, vector in enumerate(vectors)]


def _make_word_probes(words: list[str]) -> list[tuple]:
    pairs = [
        ("ties", a, b, None, None, float(len(a) % 3)) for a in words for b in words[:3]
    ]
    pairs += [
        (None, a, "two words", None, None, float(len(a))) for a in ["", "Fo", *words]
    ]
    pairs += [("constant", a, "ma", None, None, 0.1) for a in words]
    pairs += [
        ("single", "fo", "ma", None, None, rating) for rating in (1.0, None, NAN, INF)
    ]
    pairs += [("unrated", "fo", None, None, None, 1.0)]
    analogies = [
        words[:4],
        words[4:],
        ["fo", "fo", "ma", "ma"],
        ["", "", "", "fo"],
        [*words[:3], None],
    ]
    probes = pairs + [("analogy", *analogy, None) for analogy in analogies]
    return [(i, *probe) for i, probe in enumerate(probes)]


def _make_training_stats() -> list[tuple]:
    scores = [0.5, -0.25, None, NAN, INF, -INF, 0.125, 0.125, -0.5]
    rates = [0.1, None, NAN, INF, 0.2]
    durations = [10, None, 0, 61_000, 10, -7]
    memory_stats = [
        None,
        {"heap_bytes": None, "native_bytes": 5},
        {"heap_bytes": 9, "native_bytes": None},
    ]
    rows = [
        (
            step % 3,
            step % 4,
            step,
            step // 20,
            step // 7,
            [8, 0, 3, 8, -3][step % 5],
            scores[step % 9] if step % 2 else scores[step % 7],
            rates[step % 5],
            START_TIME + timedelta(microseconds=7_000_499 * step),
            durations[step % 6] if step % 5 else None,
            memory_stats[step // 3 % 3],
        )
        for step in range(90)
    ]
    singleton_rows = [
        (9, 0, 0, 0, 0, 0, 1.0, None, START_TIME, None, None),
        (10, 0, 0, 0, 0, 1, 1.0, 0.1, START_TIME, -1, None),
    ]
    return rows + singleton_rows + [rows[0]] * 40 + rows[::11]


def _make_worker_weights() -> list[tuple]:
    cases = {
        "plain": [[1.0, 2.0], [3.0, 5.5], [0.1, -0.1]],
        "Plain": [[0.1, 1e30]],
        "uneven": [[1.0, 2.0], [1.0]],
        "empty": [[], []],
        "half empty": [[], [1.0]],
        "null": [[1.0, None], [1.0, 2.0]],
        "nan": [[NAN, 1.0], [INF, -INF]],
    }
    rows = [
        (1, round_no, worker, tensor, 0, 8 * (worker + 1), vals)
        for round_no in (0, 1)
        for tensor, replicas in list(cases.items())[2 * round_no :]
        for worker, vals in enumerate(replicas)
    ]
    idle_worker_rows = [
        (1, 0, 7, "plain", 0, 0, [NAN]),
        (2, 0, 0, "plain", 0, -1, [1.0]),
    ]
    return rows + idle_worker_rows + [(3, 0, 0, "nan", 0, 1, [NAN])] + [rows[0]] * 10


def _make_small_models(rng: np.random.Generator) -> list[tuple]:
    def make_model(
        name: str, dim: int = 10, vocab: int = 0, **shape_overrides: tuple[int, int]
    ) -> list[tuple]:
        shapes = {
            "embedding": (vocab, dim),
            "lstm_w": (dim, 8),
            "lstm_rw": (2, 8),
            "lstm_b": (1, 8),
            "out_w": (vocab or dim, 2),
            "out_b": (1, vocab or dim),
        } | shape_overrides
        return [
            (name, tensor, row_no, vals)
            for tensor, shape in shapes.items()
            for row_no, vals in enumerate(rng.normal(size=shape).tolist())
        ]

    base_rows = make_model("twin")
    return [
        *base_rows,
        *[("Twin", *row[1:]) for row in base_rows],
        *[
            ("silent", tensor, row_no, [0.0] * len(vals))
            for _, tensor, row_no, vals in base_rows
        ],
        *make_model("", dim=3, vocab=260),
        *make_model("a/b=c %2F:*+é", dim=2, vocab=3, notes=(2, 1)),
        *make_model("narrow", dim=4),
        *make_model("no bias", out_b=(0, 0)),
        *make_model("two biases", lstm_b=(2, 8)),
        *make_model("wide", vocab=4, embedding=(4, 11)),
        *[
            (name, tensor, row_no + (tensor == "out_w"), vals)
            for name, tensor, row_no, vals in make_model("gap")
        ],
        *make_model("null", lstm_b=(0, 0)),
        ("null", "lstm_b", 0, [None] + [0.0] * 7),
        ("narrow", "LSTM_W", 0, [NAN]),
        ("only notes", "notes", 3, [1.0]),
    ]
