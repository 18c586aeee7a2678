"""Factorization-machine scoring and gradients as DataFrame plans.

The model is a table ``(feature_id, w, v)``: ``w`` the linear weight and
``v`` the k factors of a feature. Row -1 holds the intercept ``w0`` in ``w``
with ``v`` all zero. For active features i with values x_i::

    S_f = sum_i v_if x_i
    score = w0 + sum_i w_i x_i + 1/2 sum_f (S_f^2 - sum_i v_if^2 x_i^2)

This is linear in the number of active features. Scoring explodes each
example's features, joins the model on ``feature_id`` and sums per example.
The intercept is looked up once as a scalar and is no key of that join. An
example without features scores ``w0``, which is 0 in a model without row -1.
The k factor sums are unrolled into plain columns so the whole aggregation
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefm.functions.fmmath import logistic_multiplier, sigmoid
from cinefm.operators.common import written

INTERCEPT = -1


def model_k(model: DataFrame) -> int:
    """The factor length of a model, checking that every row agrees."""
    row = model.agg(F.min(F.size("v")).alias("lo"), F.max(F.size("v")).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError("the model is empty")
    if row["lo"] != row["hi"]:
        raise ValueError(f"factor rows differ in length: {row['lo']} to {row['hi']}")
    return int(row["lo"])


def intercept(model: DataFrame) -> Column:
    """The model's ``w0`` as a scalar; 0 without row -1."""
    return F.coalesce(model.where(F.col("feature_id") == INTERCEPT).agg(F.first("w")).scalar(), F.lit(0.0))


def explode_active(examples: DataFrame, id_col: str = "example_id", keep: list[str] | None = None,
                   drop_zeros: bool = False) -> DataFrame:
    """One row per (example, active feature); an example without any has one row with null ``feature_id`` and ``x``.

    Examples with null feature lists are left out.
    """
    pairs = F.arrays_zip(F.col("pos").alias("feature_id"), F.col("val").alias("x"))
    if drop_zeros:
        pairs = F.filter(pairs, lambda e: e["x"] != 0)
    return examples.where(F.col("pos").isNotNull() & F.col("val").isNotNull()).select(id_col, *(keep or []), F.inline_outer(pairs))


def _factor_sums(k: int) -> list[Column]:
    """lin = sum w x, s_f = sum v_f x, q_f = sum v_f^2 x^2; missing parameters and missing features count as 0."""
    x = F.coalesce(F.col("x"), F.lit(0.0))
    zero = F.lit(0.0)
    out = [F.sum(F.coalesce(F.col("w"), zero) * x).alias("lin")]
    for f in range(k):
        vf = F.coalesce(F.col("v")[f], zero)
        out.append(F.sum(vf * x).alias(f"s{f}"))
        out.append(F.sum(vf * vf * x * x).alias(f"q{f}"))
    return out


def _interaction(k: int) -> Column:
    terms = [F.col(f"s{f}") * F.col(f"s{f}") - F.col(f"q{f}") for f in range(k)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.lit(0.5) * total


def score_exploded(active: DataFrame, model: DataFrame, k: int, id_cols: list[str]) -> DataFrame:
    """The id columns and ``score`` per example, from (ids..., feature_id, x) rows.

    Features without a model row contribute nothing; the left join keeps
    every example even when none of its features has a row.
    """
    joined = active.join(model.select("feature_id", "w", "v"), "feature_id", "left")
    sums = joined.groupBy(*id_cols).agg(*_factor_sums(k))
    return sums.select(*id_cols, (intercept(model) + F.col("lin") + _interaction(k)).alias("score"))


def score_sparse(examples: DataFrame, model: DataFrame, k: int | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Score every example: (example_id, keep..., score).

    ``examples`` must be distinct by ``example_id``; keep columns (such as
    the label) are carried through the aggregation as grouping keys.
    """
    k = k or model_k(model)
    keep = keep or []
    active = explode_active(examples, "example_id", keep)
    scored = score_exploded(active, model, k, ["example_id", *keep])
    return scored.select("example_id", *keep, "score")


def score_dense(dense: DataFrame, model: DataFrame, id_col: str = "vec_id", vector_col: str = "x",
                keep: list[str] | None = None, k: int | None = None) -> DataFrame:
    """Score dense vectors: entry j is feature j; zero entries contribute nothing.

    A null vector or a vector holding a null entry scores null.
    """
    k = k or model_k(model)
    keep = keep or []
    vec = F.col(vector_col).cast("array<double>")
    bad = vec.isNull() | F.exists(vec, lambda e: e.isNull())
    sparse = dense.select(id_col, *keep, bad.alias("_bad"),
                          F.when(bad, F.array().cast("array<bigint>"))
                          .otherwise(F.sequence(F.lit(0).cast("bigint"), (F.size(vec) - 1).cast("bigint"))).alias("pos"),
                          F.when(bad, F.array().cast("array<double>")).otherwise(vec).alias("val"))
    # sequence(0, -1) on an empty vector gives [0, -1]; clip it to the vector's size.
    sparse = sparse.withColumn("pos", F.slice("pos", 1, F.size("val")))
    active = explode_active(sparse, id_col, [*keep, "_bad"], drop_zeros=True)
    scored = score_exploded(active, model, k, [id_col, *keep, "_bad"])
    return scored.select(id_col, *keep, F.when(F.col("_bad"), F.lit(None).cast("double"))
                         .otherwise(F.col("score")).alias("score"))


def predict_probability(scored: DataFrame) -> DataFrame:
    """Add ``probability`` = sigmoid(score), computed without overflow."""
    return scored.withColumn("probability", sigmoid(F.col("score")))


def item_partial_scores(items: DataFrame, model: DataFrame, k: int | None = None) -> DataFrame:
    """Per movie: ``phi`` (its own score, intercept included) and factor sums ``s``.

    For a user feature u with value x_u, the score of movie + user is
    ``phi + w_u x_u + x_u * sum_f v_uf s_f``, so one pass over the catalog
    serves every user. A movie's terms are summed in the order of its feature
    ids, so movies with equal features tie exactly, however the join ran.
    """
    k = k or model_k(model)
    zero = F.lit(0.0)
    term = F.struct("feature_id", F.coalesce("x", zero).alias("x"), F.coalesce("w", zero).alias("w"),
                    F.coalesce("v", F.array(*[zero] * k)).alias("v"))
    terms = (explode_active(items, "movie_id").join(model.select("feature_id", "w", "v"), "feature_id", "left")
             .groupBy("movie_id").agg(F.array_sort(F.collect_list(term)).alias("terms")))

    def total(of) -> Column:
        return F.aggregate("terms", F.lit(0.0), lambda sum, t: sum + of(t))

    sums = [total(lambda t: t["w"] * t["x"]).alias("lin")]
    for f in range(k):
        sums += [total(lambda t, f=f: t["v"][f] * t["x"]).alias(f"s{f}"), total(lambda t, f=f: t["v"][f] * t["v"][f] * t["x"] * t["x"]).alias(f"q{f}")]
    return terms.select("movie_id", *sums).select("movie_id", (intercept(model) + F.col("lin") + _interaction(k)).alias("phi"),
                                                  F.array(*[F.col(f"s{f}") for f in range(k)]).alias("s"))


def loss_gradients(examples: DataFrame, model: DataFrame, loss: str = "squared", reg: float = 0.01,
                   k: int | None = None) -> DataFrame:
    """L2-regularised gradient of each example's loss in each parameter it touches.

    ``examples`` carries ``label`` (squared loss) or a +-1 ``y`` (logistic
    loss). Rows: (example_id, feature_id, dw, dv), with feature_id -1 for the
    intercept (dv all zero). Missing model rows count as zero parameters.
    """
    if loss not in ("squared", "logistic"):
        raise ValueError(f"unsupported loss: {loss}")
    k = k or model_k(model)
    target = "label" if loss == "squared" else "y"
    active = explode_active(examples.select("example_id", target, "pos", "val"), "example_id", [target])
    zero_v = F.array(*[F.lit(0.0)] * k)
    joined = active.join(model.select("feature_id", "w", "v"), "feature_id", "left").select(
        "example_id", target, "feature_id", "x", F.coalesce("w", F.lit(0.0)).alias("w"), F.coalesce("v", zero_v).alias("v"))
    sums = joined.groupBy("example_id", target).agg(*_factor_sums(k))
    phi = intercept(model) + F.col("lin") + _interaction(k)
    if loss == "squared":
        g = F.lit(2.0) * (phi - F.col(target))
    else:
        g = logistic_multiplier(F.col(target), phi)
    per_example = sums.select("example_id", g.alias("g"), F.array(*[F.col(f"s{f}") for f in range(k)]).alias("S"))
    # The per-example sums rejoin their own features: both sides are keyed by example_id.
    back = joined.where(F.col("feature_id").isNotNull()).join(per_example, "example_id")
    x, v, w = F.col("x"), F.col("v"), F.col("w")
    dv = F.zip_with(F.col("S"), v, lambda s, vf: F.col("g") * x * (s - vf * x) + F.lit(reg) * vf)
    features = back.select("example_id", "feature_id", (F.col("g") * x + reg * w).alias("dw"), dv.alias("dv"))
    return features.unionByName(per_example.select(
        "example_id", F.lit(INTERCEPT).cast("bigint").alias("feature_id"), (F.col("g") + reg * intercept(model)).alias("dw"), zero_v.alias("dv")))


def score_rating_log(log: DataFrame, items: DataFrame, users: DataFrame, model: DataFrame, n_features: int,
                     k: int | None = None) -> DataFrame:
    """Score logged ratings as examples of movie features plus the user's feature.

    ``log``: (example_id, label, movie_id, user_id), distinct by example_id.
    ``items``: parsed (movie_id, pos, val). ``users``: (user_id, pos, val).
    A rating is usable when its label is finite, the movie's lists have
    equal lengths and no repeated id, and every position, the user's
    included, is in [0, n_features) and distinct. Its score uses the split
    ``phi(movie) + w_u x_u + x_u * sum_f v_uf s_f(movie)``, with the movie
    part computed once per movie, so the log is never exploded per feature.
    Returns (example_id, label, score) for usable ratings.
    """
    k = k or model_k(model)
    n = F.lit(n_features)
    in_range = F.forall("pos", lambda p: p.isNotNull() & (p >= 0) & (p < n))
    good_items = items.where((F.size("pos") == F.size("val")) & (F.size(F.array_distinct("pos")) == F.size("pos"))
                             & in_range)
    partial = item_partial_scores(good_items, model, k).join(good_items.select("movie_id", "pos"), "movie_id")
    zero_v = F.array(*[F.lit(0.0)] * k)
    params = model.select(F.col("feature_id").alias("upos"), F.col("w").alias("wu"), F.col("v").alias("vu"))
    accounts = users.select("user_id", F.col("pos").alias("upos"), F.col("val").alias("xu"))
    label = F.col("label")
    usable = (label.isNotNull() & ~F.isnan(label) & (F.abs(label) != F.lit(float("inf")))
              & (F.col("upos") >= 0) & (F.col("upos") < n) & ~F.array_contains("pos", F.col("upos")))
    joined = (log.join(written(partial, "movie-scores"), "movie_id")
              .join(written(accounts.join(params, "upos", "left"), "user-parts"), "user_id").where(usable))
    vu = F.coalesce("vu", zero_v)
    cross = F.aggregate(F.zip_with(vu, F.col("s"), lambda a, b: a * b), F.lit(0.0), lambda acc, e: acc + e)
    score = F.col("phi") + F.coalesce("wu", F.lit(0.0)) * F.col("xu") + F.col("xu") * cross
    return joined.select("example_id", "label", score.alias("score"))
