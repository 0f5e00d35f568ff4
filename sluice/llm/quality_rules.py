"""Quality rules: outliers among text statistics, by language and source.

Each document becomes a vector of transformed statistics.  For every language and source,
the mean and covariance of the most central documents are estimated by the minimum
covariance determinant: start from medians, keep the central share of documents, estimate
from them, and repeat with the distances this gives.  Small groups lean on the estimates of
all documents.  A document is rejected when its Mahalanobis distance from its group is
beyond what clean text reaches.

All of it is DataFrame aggregation over a narrow table of statistics: the texts are read once."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written
from .text_stats import text_counts

#: The statistics compared, and the least spread assumed for each: in clean text most of the
#: shares are zero for nearly every document, which alone would make the covariance singular.
FEATURES = {
    "log_word_length": 0.08,
    "symbol_share": 0.05,
    "repeated_lines": 0.12,
    "repeated_words": 0.12,
}
#: How many times the least spread is assumed before any document is seen.
WIDE = 4


def features(c: Column) -> list[Column]:
    words = F.greatest(c["n_words"], F.lit(1))
    values = (
        F.log(F.greatest(c["word_chars"], F.lit(1)) / words),
        F.sqrt(c["n_symbols"] / F.greatest(c["word_chars"], F.lit(1))),
        c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
        c["n_repeat_words"] / words,
    )
    return [value.alias(name) for name, value in zip(FEATURES, values, strict=True)]


def chi_square_below(x: float, degrees: int) -> float:
    """Chance that a chi-square value with an even number of degrees is below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** j / math.factorial(j) for j in range(degrees // 2))


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_below(middle, degrees) < share else (low, middle)
    return high


def squared_distance(names: list[str], centre: list[Column], inverse: list[list[Column]]) -> Column:
    """Squared Mahalanobis distance, with the inverse of the covariance's Cholesky factor."""
    moved = [F.col(name) - middle for name, middle in zip(names, centre, strict=True)]
    rows = [sum((w * m for w, m in zip(row, moved)), F.lit(0.0)) for row in inverse]
    return sum((value * value for value in rows), F.lit(0.0))


def with_inverse_factor(estimates: DataFrame, floors: list[float]) -> DataFrame:
    """Adds ``w_i_j``, the inverse Cholesky factor of the covariances ``c_i_j`` plus the squared
    floors; one small step a column, over a table of one row a group."""
    n = len(floors)
    for i in range(n):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    for j in range(n):
        for i in range(j, n):
            value = F.lit(1.0) if i == j else -sum(
                (F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0)
            )
            estimates = estimates.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    return estimates


def drawn(moments: DataFrame, group: list[str], towards: dict[str, float], weight: float, n: int) -> DataFrame:
    """The estimates of ``rows`` documents each, drawn towards others that count for ``weight``
    documents.  Without centres ``m_i`` in ``towards``, only the covariances are drawn.

    How far the centres are apart doesn't widen the covariance, or else an outlier that is
    alone in its group would vouch for itself.  A group without rows gets the other estimates."""
    rows, total = F.col("rows"), F.col("rows") + weight
    other = [F.lit(towards[f"m_{i}"]) if "m_0" in towards else F.col(f"m_{i}") for i in range(n)]
    own = [F.coalesce(F.col(f"m_{i}"), other[i]) for i in range(n)]
    return moments.select(
        *group,
        *[((rows * own[i] + weight * other[i]) / total).alias(f"m_{i}") for i in range(n)],
        *[
            ((rows * F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) + weight * F.lit(towards[f"c_{i}_{j}"])) / total).alias(f"c_{i}_{j}")
            for i in range(n) for j in range(i + 1)
        ],
    )


def robust_estimates(
    stats: DataFrame, group: list[str], names: list[str], floors: list[float], towards: dict[str, float], weight: float,
    allowed: float, attached: Callable[[DataFrame, DataFrame], DataFrame], central: float = 0.75, steps: int = 3,
) -> DataFrame:
    """Centres ``m_i``, covariances ``c_i_j`` and their inverse factors ``w_i_j`` of each group,
    all drawn ``towards`` known ones (see :func:`drawn`).

    Only the ``central`` share of a group takes part, and of it what lies within the squared
    distance ``allowed``: in a group of two, an outlier would belong to that share.
    ``attached`` gives the first table's rows the columns that the second has for their group."""
    n = len(names)
    cells = [(i, j) for i in range(n) for j in range(i + 1)]
    inverse = [[F.col(f"w_{i}_{j}") for j in range(i + 1)] for i in range(n)]
    centre = [F.col(f"m_{i}") for i in range(n)]
    half = lambda column: F.percentile_approx(column, F.lit(0.5), F.lit(1000))

    def estimated(moments: DataFrame) -> DataFrame:
        return written(with_inverse_factor(drawn(moments, group, towards, weight, n), floors), "estimates")

    medians = stats.groupBy(*group).agg(*[half(name).alias(f"m_{i}") for i, name in enumerate(names)])
    estimates = estimated(attached(stats, medians).groupBy(*group).agg(
        F.count("*").alias("rows"), *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(n)],
        *[
            (F.pow(half(F.abs(F.col(names[i]) - centre[i])) * 1.4826, F.lit(2)) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
            for i, j in cells
        ],
    ))
    # The covariance of the central share alone is too small by this factor for normal data.
    scale = central / chi_square_below(chi_square_quantile(central, n), n + 2)
    for _ in range(steps):
        distances = attached(stats, estimates).select(*group, *names, squared_distance(names, centre, inverse).alias("distance"))
        limits = distances.groupBy(*group).agg(F.percentile_approx("distance", F.lit(central), F.lit(1000)).alias("limit"))
        kept = F.when(F.col("distance") <= F.least(F.col("limit"), F.lit(allowed)), F.struct(*names)).alias("kept")
        estimates = estimated(attached(distances, limits).select(*group, kept).groupBy(*group).agg(
            F.count("kept").alias("rows"), *[F.avg(f"kept.{name}").alias(f"m_{i}") for i, name in enumerate(names)],
            *[(F.covar_pop(f"kept.{names[i]}", f"kept.{names[j]}") * scale).alias(f"c_{i}_{j}") for i, j in cells],
        ))
    return estimates


def _judged(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    share: float = 1 - 1e-5, weight: float = 20, keep: tuple[str, ...] = (), most_groups: int = 50_000,
) -> DataFrame:
    names, floors, n = list(FEATURES), list(FEATURES.values()), len(FEATURES)
    stats = written(
        docs.select(
            F.struct(*[F.col(f"`{name}`") for name in keep] or [F.lit(0)]).alias("doc"),
            F.to_json(F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"))).alias("group"),
            text_counts(text).alias("counts"),
        ).withColumn(
            "failed", (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
        ).select("*", *features(F.col("counts"))),
        "text-stats",
    )
    fit = stats.where(~F.col("failed")).select("group", *names)
    # A row a group: broadcast where that is few rows, joined like any table where it is many.
    few = fit.select("group").distinct().count() <= most_groups
    looked_up = (lambda table: F.broadcast(table)) if few else (lambda table: table)

    def with_values(rows: DataFrame, table: DataFrame) -> DataFrame:
        """All rows with the values of a table of one row."""
        return rows.select("*", *[F.lit(value).cast("double").alias(name) for name, value in table.first().asDict().items()])

    wide = {f"c_{i}_{j}": (WIDE * floors[i]) ** 2 if i == j else 0.0 for i in range(n) for j in range(i + 1)}
    allowed = chi_square_quantile(share, n)
    everyone = robust_estimates(fit, [], names, floors, wide, weight, allowed, with_values).first().asDict()
    estimates = robust_estimates(
        fit, ["group"], names, floors, everyone, weight, allowed, lambda rows, table: rows.join(looked_up(table), "group")
    )
    distance = squared_distance(
        names, [F.col(f"m_{i}") for i in range(n)], [[F.col(f"w_{i}_{j}") for j in range(i + 1)] for i in range(n)]
    )
    near = F.coalesce(distance <= allowed, F.lit(True))
    return stats.join(looked_up(estimates), "group", "left").select(
        "doc", "counts", F.sqrt(distance).alias("distance"), F.col("failed").alias("base_failed"),
        (~F.col("failed") & near).alias("kept"),
    )


def judge(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), **options) -> DataFrame:
    """The columns ``keep`` of every row, its counts (see :func:`text_counts`), ``distance``,
    ``base_failed`` (under 50 words, or over half of the words repeated) and ``kept``.

    ``share`` of normal text lies within the distance allowed.  Each group's estimates are drawn
    towards those of all documents as if these were ``weight`` more documents of the group, and
    those of all documents towards a wide spread: the fewer documents there are, the less is
    rejected.  Rows without language or source form groups like any others.  Documents
    that fail the base rules don't take part in the estimates."""
    return _judged(docs, keep=keep, **options).select("doc.*", "counts.*", "distance", "base_failed", "kept")


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all of their columns."""
    return _judged(docs, keep=tuple(docs.columns), **options).where("kept").select("doc.*")
