"""Weight documents so that a corpus holds wanted shares of domains it is only softly divided into.

A classifier learnt from labelled documents gives every document a chance of
belonging to each domain.  Each document then gets a nonnegative rate (how
often to use it) such that expected tokens by domain match the targets, in the
least-squares sense.  Projected gradient steps leave the driver with sums over
domains only; a document's rate follows from its chances and the steps so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from costlens.llm.storage import stored
from costlens.llm.text import chunks

#: Labelled documents and telling words that the classifier learns from, at most.
TRAINING_ROWS, TELLING_WORDS = 20_000, 2_000
#: A word tells domains apart from this chi-square statistic on.
LEAST_STATISTIC = 40.0
STEPS = 60


@dataclass(frozen=True)
class Domains:
    """Log odds of each domain: `prior`, and what each known word (ascending hashes) adds to it."""

    names: tuple[str, ...]
    prior: np.ndarray
    words: np.ndarray
    gains: np.ndarray

    def chances(self, found: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Chance of each domain for n texts, given the words that occur in them."""
        odds = np.tile(self.prior, (n, 1))
        if len(self.words) and len(found):
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            hit = self.words[at] == found
            pair = np.unique(owner[hit] * len(self.words) + at[hit])  # a word counts once in a text
            np.add.at(odds, pair // len(self.words), self.gains[pair % len(self.words)])
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each domain that hold a word."""
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            words = texts.lowered().words()
            domain = batch["domain"].slice(first, texts.n).to_numpy()
            table = pa.table({"word": words.hashes().view(np.int64), "owner": words.owner()}).group_by(["word", "owner"]).aggregate([])
            table = table.append_column("domain", pa.array(domain[table["owner"].to_numpy()])).group_by(["word", "domain"]).aggregate([([], "count_all")])
            yield from table.rename_columns(["word", "domain", "texts"]).combine_chunks().to_batches()


def learn_domains(docs: DataFrame, labelled: DataFrame, names: tuple[str, ...]) -> Domains:
    """A naive Bayes classifier over the words whose use differs most between domains.

    `labelled` has doc_id and domain; other domains than `names`, and rows
    without a doc_id, are ignored.  Without labels every domain is as likely.
    Copies of a text count once, as they would make its words look telling.
    """
    index = F.array_position(F.array(*map(F.lit, names)), F.col("domain")).cast("int") - 1
    known = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(*names)).groupBy("doc_id").agg(F.min(index).alias("domain"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "domain")  # bounded by TRAINING_ROWS
    rows = stored(rows.dropDuplicates(["text", "domain"]), "labelled")
    size = np.zeros(len(names))
    for row in rows.groupBy("domain").count().collect():
        size[row.domain] = row["count"]
    counts = rows.mapInArrow(_counted, "word long, domain int, texts long").groupBy("word").agg(*(F.sum(F.when(F.col("domain") == k, F.col("texts")).otherwise(0)).cast("double").alias(f"n{k}") for k in range(len(names))))
    every = sum((F.col(f"n{k}") for k in range(len(names))), F.lit(0.0))
    wanted = [every * float(x) / max(1.0, size.sum()) for x in size]
    statistic = sum((F.when(x > 0, (F.col(f"n{k}") - x) ** 2 / x).otherwise(0.0) for k, x in enumerate(wanted)), F.lit(0.0))
    best = counts.withColumn("statistic", statistic).where(F.col("statistic") >= LEAST_STATISTIC).orderBy(F.desc("statistic"), "word").limit(TELLING_WORDS).toPandas()
    words = best["word"].to_numpy(np.int64).view(np.uint64)
    share = (best[[f"n{k}" for k in range(len(names))]].to_numpy(float) + 0.5) / (size + 1)
    order = np.argsort(words)
    words, share = words[order], share[order]
    # a text starts from the odds of holding no telling word, and each word it holds mends them
    return Domains(names, np.log((size + 1) / (size + 1).sum()) + np.log1p(-share).sum(axis=0), words, np.log(share) - np.log1p(-share))


def _member(domains: Domains, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"]):
                words = texts.lowered().words()
                chances = domains.chances(words.hashes(), words.owner(), texts.n)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(texts.n + 1, dtype=np.int32) * chances.shape[1]), pa.array(chances.reshape(-1)))
                rest = batch.slice(first, texts.n)
                yield pa.RecordBatch.from_arrays([*(rest[x] for x in kept), pa.array(words.count.astype(np.int64)), lists], [*kept, "n_tokens", "chances"])

    return run


def memberships(docs: DataFrame, domains: Domains, kept: list[str]) -> DataFrame:
    """The columns `kept` of every document, its n_tokens (words) and its chance of each domain."""
    schema = StructType([*(docs.schema[x] for x in kept), StructField("n_tokens", LongType()), StructField("chances", ArrayType(DoubleType()))])
    return docs.mapInArrow(_member(domains, kept), schema)


def rate(steps: list[np.ndarray]) -> Column:
    """The rate that steps over `chances` lead to, from 1."""
    moves = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps)) if steps else F.array().cast("array<array<double>>")

    def take(now: Column, step: Column) -> Column:
        return F.greatest(F.lit(0.0), now - F.aggregate(F.zip_with("chances", step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b))

    return F.aggregate(moves, F.lit(1.0), take)


def fit_rates(members: DataFrame, targets: list[float], whole: int = 0) -> list[np.ndarray]:
    """Steps after which the expected tokens of each domain match the shares in `targets`.

    The total is such that the domain `whole` keeps the tokens it has.  Each
    step is the gradient, scaled by the domains' overlap among the documents in use.
    """
    n = len(targets)
    target = np.array(targets) / sum(targets)
    wanted, steps, best = None, [], np.inf
    for _ in range(STEPS):
        now = members.select("n_tokens", "chances", rate(steps).alias("rate"))
        tokens = F.col("n_tokens")
        sums = [F.sum(tokens * F.col("rate") * F.col("chances")[k]) for k in range(n)]
        overlap = [F.sum(F.when(F.col("rate") > 0, tokens * F.col("chances")[i] * F.col("chances")[j])) for i in range(n) for j in range(i, n)]
        found = [x or 0.0 for x in now.agg(*sums, *overlap).first()]
        held, gram = np.array(found[:n]), np.zeros((n, n))
        gram[np.triu_indices(n)] = found[n:]
        gram = gram + gram.T - np.diag(np.diag(gram))
        if wanted is None:
            wanted = target * held[whole] / target[whole]
        miss = held - wanted
        if not gram.any() or np.abs(miss).max() <= 1e-6 * max(1.0, wanted.sum()) or np.abs(miss).max() > 0.999 * best:
            break
        best = np.abs(miss).max()
        steps.append(np.linalg.pinv(gram, rcond=1e-9) @ miss)
    return steps


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """One row per row of `docs`: doc_id, n_tokens, chances (by domain, as in `targets`), rate.

    `labelled` names the domain of some documents; `targets` has the wanted
    share of each domain's tokens, and the first domain keeps the tokens it has.
    Null and empty texts have no tokens and get a rate like any other.
    """
    domains = learn_domains(docs, labelled, tuple(targets))
    members = stored(memberships(docs.select("doc_id", "text"), domains, ["doc_id"]), "members")
    return members.withColumn("rate", rate(fit_rates(members, list(targets.values()))))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], drawn: bool = True, seed: int = 5) -> DataFrame:
    """`docs` with each row as often as its rate says, with all its columns, whatever their names.

    A rate of 1.3 gives one copy, and a second one with a chance of 0.3, so the
    tokens written meet the targets but for what the draw adds.  The draw
    depends on `seed`, doc_id and text.  Without `drawn`, rates are rounded:
    right where a domain is to stay or go as a whole.  Null and empty texts are
    rated like any other.
    """
    domains = learn_domains(docs, labelled, tuple(targets))
    members = stored(memberships(docs.select("text"), domains, []), "members")
    steps = fit_rates(members, list(targets.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pa.RecordBatch.from_struct_array(batch["row"])
            for first, texts in chunks(row["text"]):
                words = texts.lowered().words()
                chances, rates = domains.chances(words.hashes(), words.owner(), texts.n), np.ones(texts.n)
                for step in steps:
                    rates = np.maximum(0.0, rates - chances @ step)
                copies = np.floor(rates + batch["draw"].slice(first, texts.n).to_numpy()).astype(np.int64)
                taken = batch["row"].slice(first, texts.n).take(pa.array(np.repeat(np.arange(texts.n), copies)))
                yield pa.RecordBatch.from_arrays([taken], ["row"])

    key = [F.col(x) for x in ("doc_id", "text") if x in docs.columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 40)) / float(1 << 40) if drawn else F.lit(0.5)
    row = F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("row")
    return docs.select(row, draw.alias("draw")).mapInArrow(run, StructType([StructField("row", docs.schema)])).select("row.*")
