"""Finds secrets in whole texts: by three fixed rules, and by a small convolutional network.

The network reads every other run of characters that could be a secret, with the text around it.
It learns from labelled findings; the threshold is the highest one that still finds the wanted share of
the secrets held out from training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.sources.tables import read_table

# The fixed rules, in the order that breaks ties, with the least length of what they find.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")
ASSIGN_CHARS = 6

# What the network judges, with the text around it: runs of at least 16 key characters with a digit and a letter, and
# shorter ones after the name of a credential or the user in a URL.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NAMED = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?)["']?[ \t]*[:=]>?[ \t]*["']?([^\s"'<>,;]{6,})|://[^\s/:@]*:([^\s/@]{6,})@""", re.IGNORECASE
)
# Ordinary words, from which the network learns what a short secret is not.
WORD = re.compile(r"(?<!\S)[A-Za-z0-9+/_=-]{6,15}(?!\S)")
AROUND = 24
FILTERS, WIDTH = 16, 5
SYMBOLS = 256

Span = tuple[int, int, int]


def rule_spans(text: str) -> list[Span]:
    """(start, kind, end) of every finding of the fixed rules, in order of start and then kind."""
    # Lower-cases A-Z only, so positions stay those of the text.
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(lower) if m.end(2) - m.start(2) >= ASSIGN_CHARS]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, spans: list[Span]) -> list[tuple[int, int, int]]:
    """(start, end, name) of runs that may be a secret and touch no finding of the rules; name is where its name starts, or else start."""
    runs = {(m.start(), m.end()): m.start() for m in CANDIDATE.finditer(text) if re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0])}
    runs |= {m.span(m.lastindex): m.start() for m in NAMED.finditer(text)}
    return [(a, b, name) for (a, b), name in runs.items() if all(b <= start or end <= a for start, _, end in spans)]


def symbols(text: str, start: int, end: int, name: int | None = None) -> np.ndarray:
    """The run and its surroundings, without its name, as numbers below 256; the run's characters have the upper half."""
    if name is not None and name < start:
        near = text[max(0, name - AROUND) : name]
        text, start, end = near + text[start : end + AROUND], len(near), len(near) + end - start
    first = max(0, start - AROUND)
    codes = np.frombuffer(text[first : end + AROUND].encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(codes < 127, codes, 127).astype(np.int64)
    codes[start - first : end - first] += 128
    return np.concatenate([codes, np.zeros(WIDTH, np.int64)])


class SecretNetwork:
    """One convolution over characters, the largest response of each filter, and a logistic output."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.parts = [rng.normal(0, 0.2, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
        self.threshold = np.inf

    def _forward(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = np.concatenate([*rows, np.zeros(WIDTH, np.int64)])
        n = len(flat) - WIDTH
        response = sum(self.parts[0][k][flat[k : k + n]] for k in range(WIDTH)) + self.parts[1]
        ends = np.cumsum(list(map(len, rows)))
        pooled = np.maximum.reduceat(response, ends - list(map(len, rows)), axis=0)
        return flat, response, pooled

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Log-odds of being a secret."""
        out = [np.maximum(self._forward(rows[i : i + 256])[2], 0) @ self.parts[2] + self.parts[3] for i in range(0, len(rows), 256)]
        return np.concatenate(out) if out else np.zeros(0)

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, recall: float, epochs: int = 8, rate: float = 0.01) -> None:
        """Trains on about four fifths of the runs and sets the threshold on the rest; equal runs stay on one side.

        Every row trained on counts twice, once without its surroundings, so they can't decide alone.
        """
        rng = np.random.default_rng(5)
        side: dict[bytes, float] = {}
        held_out = np.array([side.setdefault(x[x >= 128].tobytes(), rng.random()) < 0.2 for x in rows], bool)
        held, train = np.flatnonzero(held_out), np.flatnonzero(~held_out)
        rows, labels = [*rows, *(np.where(rows[i] >= 128, rows[i], 0) for i in train)], np.concatenate([labels, labels[train]])
        train = np.concatenate([train, np.arange(len(held_out), len(rows))])
        if not labels[train].any() or not labels[held].any() or labels[train].all():
            return
        rarity = np.where(labels, 0.5 / labels[train].mean(), 0.5 / (1 - labels[train].mean()))
        first, second, steps = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts], 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
                flat, response, pooled = self._forward([rows[i] for i in at])
                lengths = np.array([len(rows[i]) for i in at])
                hidden = np.maximum(pooled, 0)
                error = (1 / (1 + np.exp(-(hidden @ self.parts[2] + self.parts[3]))) - labels[at]) * rarity[at] / len(at)
                back = np.outer(error, self.parts[2]) * (pooled > 0)
                kernel = np.zeros_like(self.parts[0])
                starts = np.cumsum(lengths) - lengths
                peak = np.array([s + response[s : s + n].argmax(0) for s, n in zip(starts, lengths)])
                for k in range(WIDTH):
                    np.add.at(kernel[k], (flat[peak + k], np.arange(FILTERS)), back)
                steps += 1
                for i, slope in enumerate((kernel, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                    first[i] += 0.1 * (slope - first[i])
                    second[i] += 0.01 * (slope**2 - second[i])
                    self.parts[i] -= rate * (first[i] / (1 - 0.9**steps)) / (np.sqrt(second[i] / (1 - 0.99**steps)) + 1e-8)
        scores = np.sort(self.score([rows[i] for i in held[labels[held]]]))
        self.threshold = scores[int((1 - recall) * len(scores))]


def labelled_findings(docs: DataFrame, sample_docs: int, text: str = "text") -> DataFrame:
    """(symbols, is_secret) from about sample_docs random documents: what the rules find, and the runs they leave.

    The name in front of a secret is left out: the network only has to judge runs that no rule names.
    """
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                spans = rule_spans(body)
                for start, kind, end in spans:
                    value = start if kind else max(body.rfind(c, start, end) for c in ":= \"'") + 1
                    rows.append((symbols(body, value, end, start).tolist(), True))
                # A run with a name may well be a secret, so it is no example of the contrary.
                runs = candidates(body, spans)
                named = [(name, 0, end) for start, end, name in runs if name < start]
                plain = [(start, end) for start, end, name in runs if name == start]
                if word := WORD.search(body, len(body) // 2):
                    plain.append(word.span())
                rows += [(symbols(body, a, b).tolist(), False) for a, b in plain if all(b <= start or end <= a for start, _, end in spans + named)]
            yield pd.DataFrame(rows, columns=["symbols", "is_secret"])

    share = min(1.0, sample_docs / max(docs.count(), 1))
    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL").sample(share, seed=11)
    return texts.mapInPandas(gather, "symbols array<int>, is_secret boolean")


def train_network(labelled: DataFrame, recall: float = 0.95, most_rows: int = 20_000) -> SecretNetwork:
    """A network fitted to at most most_rows labelled findings; without both kinds it finds nothing."""
    rows = labelled.limit(most_rows).toPandas()
    network = SecretNetwork()
    network.fit([np.array(x, np.int64) for x in rows["symbols"]], rows["is_secret"].to_numpy(bool), recall)
    return network


def text_findings(texts: list[str | None], network: SecretNetwork) -> list[list[Span]]:
    """All findings of each text in order; the network judges the runs of all texts together."""
    found = [rule_spans(t) if t else [] for t in texts]
    runs = [(i, run) for i, t in enumerate(texts) if t for run in candidates(t, found[i])]
    for at in range(0, len(runs), 4096):
        part = runs[at : at + 4096]
        scores = network.score([symbols(texts[i], *run) for i, run in part])
        for (i, (start, end, _)), score in zip(part, scores):
            if score >= network.threshold:
                found[i].append((start, 3, end))
    return [sorted(x) for x in found]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _by_batch(change: Callable[[pd.Series], pd.DataFrame]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield change(batch.iloc[at : at + 1000])

    return run


def find_secrets(docs: DataFrame, network: SecretNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: doc_id, rule_spans and spans, each as comma-joined kind:start:end in code points, and counts by kind.

    A null or empty text has no findings. Repeated rows are each returned. An empty table stays empty.
    """
    def find(batch: pd.DataFrame) -> pd.DataFrame:
        found = text_findings(batch["text"].tolist(), network)
        counts = {f"n_{k}": [sum(x[1] == i for x in spans) for spans in found] for i, k in enumerate(KINDS)}
        rules = [_joined([x for x in spans if x[1] < 3]) for spans in found]
        return pd.DataFrame({"doc_id": batch["doc_id"], **counts, "rule_spans": rules, "spans": list(map(_joined, found))})

    # A key travels as text, which keeps nulls and all digits of a long.
    rows = docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = rows.mapInPandas(_by_batch(find), f"doc_id string, {counts}, rule_spans string, spans string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def redact_secrets(docs: DataFrame, network: SecretNetwork, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """docs with every finding replaced by the mark; all rows and columns stay, and a null text stays null."""
    def redacted(body: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return body
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [body[at:start], mark]
            at = max(at, end)
        return "".join([*parts, body[at:]])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 1000):
            part = texts.iloc[at : at + 1000].tolist()
            out += map(redacted, part, text_findings(part, network))
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, clean(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every stored document, with a checksum of what the fixed rules find."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, train_network(labelled_findings(docs, sample_docs=20_000)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("rule_spans", 256).alias("base_sha256"), "spans", "n_learned")
