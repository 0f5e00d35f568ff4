"""A toxicity score learned from many weak voters.

Voters look at a text's words: lists of insults by theme, word beginnings that labelled
toxic texts hold far more often than others, insults after a word of address, and insults
that come back.  None is reliable, and many fire together.  A generative model of their
votes, given the hidden label, estimates how accurate each is and how each pair goes
together.  Its posterior labels then train a sparse linear classifier over word beginnings,
which scores every text.

The lists and the classifier are learned from at most ``most_rows`` documents each; votes
and scores cover all."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written
from .terms import Terms, terms_of

#: Everyday English insults by theme.
THEMES = {
    "wits": "idiot idiots stupid moron morons dumb fool fools imbecile clown clowns",
    "worth": "worthless pathetic loser losers useless failure nobody",
    "filth": "trash scum garbage filth vermin disgusting vile",
}
#: Words by which a text addresses somebody.
ADDRESS = "you your youre u du dich dein tu toi ton te tes eres usted"

#: Lengths of the word beginnings that stand for inflected forms.
STARTS = (4, 6)
#: How many lists the learned word beginnings are dealt into.
LEARNED_LISTS = 4


def forms_of(words: pa.Array) -> list[pa.Array]:
    """The words themselves, and their beginnings of each length in :data:`STARTS`."""
    length = pc.utf8_length(words)
    starts = [
        pc.if_else(pc.greater_equal(length, size), pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, size), "*", ""), None)
        for size in STARTS
    ]
    return [words, *starts]


def marks_of(terms: Terms, known: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The marks that texts hold, as text numbers and places in the returned list of marks.

    A mark is a word or the beginning of one (``scum``, ``path*``), and another one, with
    ``+``, when the text holds it twice or more.  Only those of ``known`` are looked for
    when it is given; it has marks without ``+``."""
    forms = forms_of(terms.words)
    if known is None:
        known = pc.unique(pa.concat_arrays(forms)).drop_null()
    codes = np.concatenate([pc.fill_null(pc.index_in(form, value_set=known), -1).to_numpy()[terms.places] for form in forms])
    cells = np.tile(terms.texts, len(forms))[codes >= 0] * len(known) + codes[codes >= 0]
    cells, counts = np.unique(cells, return_counts=True)
    again = cells[counts > 1]
    size = max(1, len(known))
    return (
        np.concatenate([cells, again]) // size, np.concatenate([cells % size, again % size + size]),
        pa.concat_arrays([known, pc.binary_join_element_wise(known, "+", "")]),
    )


def without_plus(marks: Iterable[str]) -> pa.Array:
    return pa.array(sorted({mark.removesuffix("+") for mark in marks}), pa.string())


def telling_marks(rows: DataFrame, most: int, least_toxic: float, least_surprise: float = 25) -> list[str]:
    """The marks that most set toxic texts apart, of those whose texts are toxic to a share
    of ``least_toxic`` or more.

    ``rows`` has ``text`` and ``toxic`` from 0 to 1.  Marks are ranked by the logarithm of
    how much likelier their count of toxic texts is with a share of their own than with that
    of all texts, doubled.  Among very many words, chance alone brings some above 20, so
    ``least_surprise`` lies higher."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, codes, marks = marks_of(terms_of(batch.column(0)))
            toxic = batch.column(1).to_numpy()[texts]
            n, t = np.bincount(codes, minlength=len(marks)), np.bincount(codes, toxic, len(marks))
            held = t > 0
            yield pa.RecordBatch.from_pydict({"mark": marks.filter(pa.array(held)), "n": n[held], "t": t[held]})

    texts, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if not 0 < toxic < texts:
        return []
    # A mark's texts without a toxic one are not tallied; such marks can't be telling.
    counted = rows.select("text", "toxic").mapInArrow(tally, "mark string, n long, t double").groupBy("mark").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t")
    )
    part = lambda count, share: F.when(count > 0, count * F.log(count / (F.col("n") * share))).otherwise(0.0)
    surprise = 2 * (part(F.col("t"), toxic / texts) + part(F.col("n") - F.col("t"), 1 - toxic / texts))
    ranked = counted.where(F.col("t") > F.greatest(F.lit(least_toxic), F.lit(toxic / texts)) * F.col("n")).withColumn(
        "surprise", surprise
    ).where(F.col("surprise") >= least_surprise)
    return [row.mark for row in ranked.orderBy(F.desc("surprise"), "mark").limit(most).collect()]


class Voters(NamedTuple):
    """Lists of marks; a voter fires on a text that holds an entry of its list.

    Two more voters fire on insults of the themes within three words after a word of
    address, and on texts that repeat such an insult."""

    lists: list[frozenset[str]]

    @property
    def count(self) -> int:
        return len(self.lists) + 2

    def votes(self, texts: pa.Array) -> np.ndarray:
        """For each text, a number whose bits say which voters fire."""
        terms, fired = terms_of(texts), np.zeros((self.count, len(texts)), bool)
        insults = " ".join(THEMES.values()).split()
        owners, codes, marks = marks_of(terms, without_plus([*insults, *frozenset().union(*self.lists)]))
        lists = [*self.lists, frozenset(), frozenset(f"{word}+" for word in insults)]
        for voter, entries in enumerate(lists):
            fired[voter, owners[pc.is_in(marks, value_set=pa.array(sorted(entries), pa.string())).to_numpy(zero_copy_only=False)[codes]]] = True
        insult, address = (
            pc.is_in(terms.words, value_set=pa.array(words)).to_numpy(zero_copy_only=False)[terms.places]
            for words in (insults, ADDRESS.split())
        )
        for step in (1, 2, 3):
            addressed = insult[step:] & address[:-step] & (terms.texts[step:] == terms.texts[:-step])
            fired[-2, terms.texts[step:][addressed]] = True
        return (fired * (1 << np.arange(self.count))[:, None]).sum(0)


def voters_from(marks: list[str]) -> Voters:
    """Voters of the themes, and of the learned marks dealt out in turn."""
    learned = [frozenset(marks[i::LEARNED_LISTS]) for i in range(LEARNED_LISTS)]
    return Voters([frozenset(words.split()) for words in THEMES.values()] + learned)


def posterior(
    votes: np.ndarray, unlabelled: np.ndarray, clean: np.ndarray, toxic: np.ndarray, voters: int, rounds: int = 200
) -> np.ndarray:
    """How likely a text is toxic, for every pattern of votes.

    ``unlabelled``, ``clean`` and ``toxic`` count the texts of each pattern in ``votes`` by
    what is known of them.  Votes v and label y follow ``exp(b y + sum_j (a_j + w_j y) v_j +
    sum_jk c_jk v_j v_k)``, where w tells how accurate a voter is and c how two voters go
    together beyond the label.  The few voters allow exact sums over all patterns;
    expectation maximisation fits the model, with known labels held.  Texts without any vote
    are taken as clean, unless known to be toxic, which settles the labels' sides."""
    states = np.arange(1 << voters)
    bits = (states[:, None] >> np.arange(voters) & 1).astype(float)
    first, second = np.triu_indices(voters, 1)
    shared = np.concatenate([bits, bits[:, first] * bits[:, second]], axis=1)
    own = np.concatenate([np.ones((len(states), 1)), bits], axis=1)
    features = np.block([[shared, np.zeros_like(own)], [shared, own]])  # all states, clean and then toxic
    counts = np.zeros((3, len(states)))
    for row, known in zip(counts, (unlabelled, clean, toxic), strict=True):
        np.add.at(row, votes, known)
    counts[1, 0], counts[0, 0] = counts[1, 0] + counts[0, 0], 0
    total = max(1.0, counts.sum())
    weights = np.zeros(features.shape[1])
    # Pairs are taken as independent, given the label, unless many texts speak against it.
    ridge = np.where((np.arange(len(weights)) >= voters) & (np.arange(len(weights)) < shared.shape[1]), 0.0003, 1 / total)
    share = np.where(bits.sum(1) >= (3 if counts[2].any() else 1), 0.95, 0.05)  # to begin with, few voters settle it
    for turn in range(rounds):
        seen = np.concatenate([counts[1] + counts[0] * (1 - share), counts[2] + counts[0] * share]) / total
        for _ in range(2 if turn else 40):  # Newton steps towards the weights under which the counts are likeliest
            scores = features @ weights
            odds = np.exp(scores - scores.max())
            odds /= odds.sum()
            mean = odds @ features
            slope = (seen @ features - mean) - weights * ridge
            curve = (features * odds[:, None]).T @ features - np.outer(mean, mean) + np.diag(ridge + 1e-9)
            step = np.linalg.solve(curve, slope)
            weights += step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
        scores = features @ weights
        share = 1 / (1 + np.exp(np.clip(scores[: len(states)] - scores[len(states) :], -30, 30)))
    return share[votes]


def fit_classifier(rows: DataFrame, most_marks: int, penalty: float) -> tuple[float, dict[str, float]]:
    """A lasso logistic model of ``toxic`` (0 to 1) over the telling marks of ``text`` and the
    insults of the themes: the base and the weight of each mark that has one."""
    share = rows.agg(F.avg("toxic")).first()[0]
    base = float(np.log((share + 1e-4) / (1 - share + 1e-4))) if share is not None else 0.0
    if share is None:
        return base, {}
    marks = list(dict.fromkeys(telling_marks(rows, most_marks, least_toxic=0.3) + " ".join(THEMES.values()).split()))
    known = without_plus(marks)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, codes, names = marks_of(terms_of(batch.column(0)), known)
            order = np.argsort(owners, kind="stable")
            starts = np.searchsorted(owners[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(starts), names.take(pa.array(codes[order])))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], ["marks", "toxic"])

    found = rows.select("text", "toxic").mapInArrow(held, "marks array<string>, toxic double")
    vectors = CountVectorizerModel.from_vocabulary(marks, inputCol="marks", outputCol="features", binary=True).transform(found)
    # A posterior label is a toxic and a clean row that share the weight.
    sides = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("toxic")).alias("weight")),
    ))
    labelled = written(vectors.select("features", sides.alias("side")).select("features", "side.*").where("weight > 0"), "labelled")
    model = LogisticRegression(
        weightCol="weight", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60, family="binomial"
    ).fit(labelled)
    weights = {mark: float(w) for mark, w in zip(marks, model.coefficients, strict=True) if w}
    return float(model.intercept), weights


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
    most_rows: int = 20_000, most_marks: int = 2_000, penalty: float = 0.0001,
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its text is toxic.

    Only labels of rows for which ``learn`` (a condition on ``doc_id``) holds are used.
    Missing and empty texts are scored as texts without a mark.  A missing label is no
    label; without any, the lists of everyday insults and their votes decide alone."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    known = written(labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("double").alias("toxic")).where(
        learn & F.col("toxic").isin(0, 1)
    ).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")

    def some(of: DataFrame) -> DataFrame:
        every = max(1, -(-of.count() // most_rows))
        return of.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    voters = voters_from(telling_marks(written(rows.join(some(known), "doc_id"), "labelled"), most_marks, least_toxic=0.7))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(voters.votes(batch.column(1)))], ["doc_id", "votes"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    voted = written(rows.mapInArrow(vote, f"doc_id {id_type}, votes long").join(known, "doc_id", "left"), "votes")
    patterns = voted.groupBy("votes").agg(
        *[F.count_if(F.coalesce("toxic", F.lit(-1.0)) == value).alias(name) for name, value in (("open", -1), ("clean", 0), ("toxic", 1))]
    ).orderBy("votes").toPandas()
    columns = [patterns[name].to_numpy() for name in ("votes", "open", "clean", "toxic")]
    likely = posterior(*columns, voters.count)
    found = docs.sparkSession.createDataFrame(
        [(int(votes), float(p)) for votes, p in zip(columns[0], likely, strict=True)], "votes long, toxic double"
    )
    sample = some(voted.drop("toxic")).join(F.broadcast(found), "votes").select("doc_id", "toxic")
    base, weights = fit_classifier(written(rows.join(sample, "doc_id"), "posterior"), most_marks, penalty)
    marks = without_plus(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, codes, names = marks_of(terms_of(batch.column(1)), marks)
            points = np.array([weights.get(name, 0.0) for name in names.to_pylist()])
            total = base + np.bincount(owners, points[codes], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {id_type}, score double")
