"""Learned and matched views of the orders: cancellation risk, demand forecasts, vendor matching.

All three are Spark jobs end to end: the cancellation model is a Spark ML
estimator trained by distributed gradient steps, the forecast is grouped
aggregates over a per-vendor calendar, and name matching is an equi-join on
shared name tokens against the (small, size-checked, broadcast) vendor list.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.items import item_texts
from comanda.functions.parsing import is_cancelled, is_completed, name_key
from comanda.operators.lookups import latest_vendor_names, sized_for_broadcast
from comanda.operators.orders import distinct_orders, with_amounts, with_times
from comanda.sources.sinks import materialize

# --- cancellation risk ------------------------------------------------------------------------

CATEGORICAL = ["vendor", "channel", "weekday", "hour"]
NUMERIC = ["gross", "fee", "items", "takeaway"]


def _category(c: F.Column) -> F.Column:
    """A category value, with missing and empty text as the one category ``?``."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("?"))


def cancellation_features(orders: DataFrame) -> DataFrame:
    """One row per order (exact repeats once) with features known when it is placed and its outcome.

    The label is 1 for cancelled, 0 for completed; orders still open have no label. An
    order without a readable creation time has weekday and hour ``?``.
    """
    rows = with_amounts(with_times(distinct_orders(
        orders, "cafeteria", "comprobante_pago", "fecha_creacion", "monto", "tasa", "productos_json", "para_llevar", "orden_completada")))
    label = F.when(is_cancelled("orden_completada"), 1.0).when(is_completed("orden_completada"), 0.0)
    return rows.select(
        "id_orden", "created_at",
        _category(F.col("cafeteria")).alias("vendor"),
        _category(F.lower(F.trim("comprobante_pago"))).alias("channel"),
        _category(F.dayofweek("created_at").cast("string")).alias("weekday"),
        _category(F.hour("created_at").cast("string")).alias("hour"),
        F.coalesce(F.col("monto_value").cast("double"), F.lit(0.0)).alias("gross"),
        F.coalesce(F.col("tasa_value").cast("double"), F.lit(0.0)).alias("fee"),
        F.coalesce(F.size(item_texts("productos_json")), F.lit(0)).cast("double").alias("items"),
        F.coalesce(F.col("para_llevar").cast("double"), F.lit(0.5)).alias("takeaway"),
        label.alias("label"),
    )


def cancellation_estimator() -> Pipeline:
    """Category indexing and one-hot encoding, then an L2-regularised logistic regression."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, standardization=True,
                               maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def order_cancellation_model(orders: DataFrame, train_before: date) -> tuple[DataFrame, float]:
    """Trains on labelled orders created before ``train_before`` and scores every order.

    Returns the scores (``id_orden``, ``created_at``, ``vendor``, ``cancel_probability``,
    ``predicted_cancel``, ``cancelled``) and the area under the ROC curve on the
    labelled orders from ``train_before`` on, the held-out months. The feature
    table is stored once in shared storage, so fitting, evaluating and scoring do
    not each re-read and re-parse the raw orders.
    """
    feats = materialize(cancellation_features(orders), "cancellation-features")
    cutoff = F.lit(train_before).cast("timestamp_ntz")
    train = feats.where(F.col("label").isNotNull() & (F.col("created_at") < cutoff))
    fitted = cancellation_estimator().fit(train)
    scored = fitted.transform(feats)
    held_out = scored.where(F.col("label").isNotNull() & (F.col("created_at") >= cutoff))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held_out) \
        if not held_out.isEmpty() else float("nan")
    out = scored.select(
        "id_orden", "created_at", "vendor",
        vector_to_array("probability")[1].alias("cancel_probability"),
        (F.col("prediction") == 1.0).alias("predicted_cancel"),
        (F.col("label") == 1.0).alias("cancelled"),
    )
    return out, auc


# --- demand forecast --------------------------------------------------------------------------

def daily_completed_series(orders: DataFrame) -> DataFrame:
    """Per vendor, completed orders on every day from its first order to the last day in the data.

    Days without orders are present with 0: each vendor's calendar is generated
    from its own date range, at most one row per day. The (vendor, day) counts are
    stored once in shared storage, so the orders are read and de-duplicated once;
    the last day is one number brought to the driver.
    """
    rows = with_times(distinct_orders(
        orders.where(is_completed("orden_completada")), "cafeteria", "fecha_creacion"))
    rows = rows.where(F.col("created_date").isNotNull() & F.col("cafeteria").isNotNull())
    counts = materialize(rows.groupBy(F.col("cafeteria").alias("vendor"), F.col("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    ), "daily-counts")
    last = counts.agg(F.max("day")).first()[0]
    spans = counts.groupBy("vendor").agg(F.min("day").alias("first"))
    calendar = spans.select("vendor", F.explode(F.sequence("first", F.lit(last))).alias("day"))
    return calendar.join(counts, ["vendor", "day"], "left").select(
        "vendor", "day", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")
    )


def weekday_forecast(series: DataFrame, horizon: int = 28, half_life: int = 12) -> DataFrame:
    """Forecasts each vendor's next ``horizon`` days: per weekday, the mean of its whole history,
    a day counting half as much as one ``half_life`` weeks later."""
    last = series.agg(F.max("day")).first()[0]
    if last is None:
        return series.sparkSession.createDataFrame([], "vendor string, forecast_date date, forecast_orders double")
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), "day") / (7.0 * half_life))
    profile = series.groupBy("vendor", F.dayofweek("day").alias("weekday")).agg(
        F.round(F.sum(F.col("orders") * weight) / F.sum(weight), 6).alias("forecast_orders")
    )
    days = [last + timedelta(days=i) for i in range(1, horizon + 1)]
    future = series.select("vendor").distinct().select(
        "vendor", F.explode(F.array(*[F.lit(d) for d in days])).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return future.join(profile, ["vendor", "weekday"], "left").select(
        "vendor", "forecast_date", F.coalesce("forecast_orders", F.lit(0.0)).cast("double").alias("forecast_orders")
    )


def vendor_demand_forecast(orders: DataFrame, horizon: int = 28, half_life: int = 12) -> DataFrame:
    """Each vendor's forecast daily completed orders for the ``horizon`` days after the data ends."""
    return weekday_forecast(daily_completed_series(orders), horizon, half_life)


def forecast_backtest(orders: DataFrame, horizon: int = 28, half_life: int = 12) -> DataFrame:
    """Per vendor: how far the forecast and a flat mean were off on the last ``horizon`` days, held out.

    Both know only the days before: the forecast as :func:`vendor_demand_forecast` makes it, the
    flat mean as orders per day since the first order of any vendor. Errors are mean absolute
    differences to the daily orders, days without any included. Without earlier days there are no rows.
    """
    series = daily_completed_series(orders)
    spark = series.sparkSession
    start, end = series.agg(F.min("day"), F.max("day")).first()
    cut = end and end - timedelta(days=horizon)
    if cut is None or cut < start:
        return spark.createDataFrame(
            [], "vendor string, held_out_orders bigint, flat_mean double, flat_mae double, forecast_mae double")
    history = series.where(F.col("day") <= F.lit(cut))
    before = F.sum(F.when(F.col("day") <= F.lit(cut), F.col("orders")).otherwise(0))
    flat = series.groupBy("vendor").agg((before / F.lit(float((cut - start).days + 1))).alias("flat_mean"))
    days = F.array(*[F.lit(cut + timedelta(days=i)) for i in range(1, horizon + 1)])
    held_out = flat.select("vendor", "flat_mean", F.explode(days).alias("day")).join(series, ["vendor", "day"], "left")
    forecast = weekday_forecast(history, horizon, half_life).withColumnRenamed("forecast_date", "day")
    rows = held_out.join(forecast, ["vendor", "day"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    return rows.groupBy("vendor").agg(
        F.sum("orders").alias("held_out_orders"), F.max("flat_mean").alias("flat_mean"),
        F.avg(F.abs(F.col("orders") - F.col("flat_mean"))).alias("flat_mae"),
        F.avg(F.abs(F.col("orders") - F.coalesce("forecast_orders", F.lit(0.0)))).alias("forecast_mae"))


# --- vendor matching --------------------------------------------------------------------------

# Accented letters and their plain forms, for comparing names typed with and without accents.
ACCENTED = "áéíóúüñàèìòùâêîôû"
PLAIN = "aeiouunaeiouaeiou"
# Spanish words too common to tell two names apart.
STOPWORDS = ["de", "del", "la", "las", "el", "los", "y", "e"]


def plain_name(c) -> F.Column:
    """Lower-cased, accents removed, punctuation to spaces, white space collapsed."""
    text = F.translate(F.lower(F.col(c) if isinstance(c, str) else c), ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), r"\s+", " "))


def _tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    words = F.explode(F.array_distinct(F.split(plain_name(text), " ")))
    return df.select(key, words.alias("token")).where(
        (F.col("token") != "") & ~F.col("token").isin(STOPWORDS)
    )


def _vendors_at_institutions(orders: DataFrame, canon: DataFrame) -> DataFrame:
    """Institutions of the orders without vendor id and code, with the vendor at their site.

    A vendor's name ends in its site (``Maíz Urbano - Aurora``). An institution is at a site
    when its name holds all words of it (``Colegio Aurora``); of several sites, the one with
    the most words counts. Where several vendors share it, the method is ``ambiguous_site``
    and no vendor is named. Orders without an institution, or at no vendor's site, stay unmatched.
    """
    named = orders.where(F.col("cafeteria").isNull() & F.col("cafeteria_id").isNull()).groupBy(
        F.col("institucion").alias("raw_value")).agg(F.count(F.lit(1)).alias("orders"))
    sites = canon.select("vendor_id", F.regexp_extract("vendor_name", r"\s-\s+([^-]+)$", 1).alias("site"))
    words = _tokens(sites, "vendor_id", "site")
    lengths = words.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("words"))
    held = _tokens(named, "raw_value", "raw_value").join(sized_for_broadcast(words), "token").groupBy(
        "raw_value", "vendor_id").agg(F.count(F.lit(1)).alias("held"))
    there = held.join(sized_for_broadcast(lengths), "vendor_id").where("held = words")
    there = there.groupBy("raw_value", "words").agg(F.count(F.lit(1)).alias("vendors"), F.min("vendor_id").alias("least"))
    best = there.groupBy("raw_value").agg(F.max(F.struct("words", "vendors", "least")).alias("best"))
    found = named.join(best, "raw_value", "left").withColumn(
        "vendor_id", F.when(F.col("best.vendors") == 1, F.col("best.least")))
    return found.join(canon, "vendor_id", "left").select(
        F.lit("orders.institucion").alias("source"), "raw_value", "vendor_id", "vendor_name",
        F.when(F.col("best.vendors") == 1, "site").when(F.col("best.vendors") > 1, "ambiguous_site").alias("method"),
        F.when(F.col("vendor_id").isNotNull(), 1.0).alias("score"), "orders",
    )


def vendor_name_matching(orders: DataFrame, vendors: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Resolves vendor references that lack a usable id to canonical vendors.

    Three kinds of reference: orders whose vendor id is missing but which carry a
    vendor code (``caf-07`` is vendor 7), orders with neither but with an institution,
    and every vendor name variant in the vendor table (re-registrations, case and
    spacing variants). Codes resolve by number; institutions by site
    (:func:`_vendors_at_institutions`); names resolve by token-set similarity (Jaccard
    over name words without accents or stopwords) to the canonical name of each vendor
    (its latest registration), keeping the best match at or above ``min_score``.
    Candidates come from an equi-join on shared tokens, so each reference meets
    only vendors that share a word with it.
    """
    canon = sized_for_broadcast(latest_vendor_names(vendors).withColumnRenamed("key", "vendor_id")
                                .withColumnRenamed("nombre", "vendor_name"))
    coded = (
        orders.where(F.col("cafeteria").isNull() & F.col("cafeteria_id").isNotNull())
        .groupBy(F.col("cafeteria_id").alias("raw_value")).agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("_num", F.regexp_extract("raw_value", r"([0-9]+)\s*$", 1).try_cast("bigint"))
    )
    canon_num = canon.withColumn("_num", F.col("vendor_id").try_cast("bigint"))
    by_code = coded.join(canon_num, "_num", "left").select(
        F.lit("orders.cafeteria_id").alias("source"), "raw_value", "vendor_id", "vendor_name",
        F.lit("code").alias("method"), F.when(F.col("vendor_id").isNotNull(), 1.0).alias("score"), "orders",
    )
    names = vendors.where(F.col("nombre").isNotNull()).groupBy(F.col("nombre").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    q_tokens = _tokens(names, "raw_value", "raw_value")
    c_tokens = _tokens(canon, "vendor_id", "vendor_name")
    q_size = q_tokens.groupBy("raw_value").agg(F.count(F.lit(1)).alias("_qn"))
    c_size = c_tokens.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_cn"))
    shared = q_tokens.join(sized_for_broadcast(c_tokens), "token").groupBy("raw_value", "vendor_id").agg(
        F.count(F.lit(1)).alias("_shared")
    )
    scored = shared.join(q_size, "raw_value").join(sized_for_broadcast(c_size), "vendor_id").withColumn(
        "score", F.col("_shared") / (F.col("_qn") + F.col("_cn") - F.col("_shared"))
    )
    best = scored.groupBy("raw_value").agg(F.max_by(F.struct("vendor_id", "score"), F.struct("score", "vendor_id")).alias("_b"))
    by_name = names.join(best, "raw_value", "left").select(
        "raw_value", F.col("_b.vendor_id").alias("vendor_id"), F.col("_b.score").alias("score"), "orders"
    ).withColumn("vendor_id", F.when(F.col("score") >= min_score, F.col("vendor_id")))
    by_name = by_name.join(canon, "vendor_id", "left").select(
        F.lit("cafeterias.nombre").alias("source"), "raw_value", "vendor_id", "vendor_name",
        F.when(name_key("raw_value") == name_key("vendor_name"), F.lit("same_name"))
        .when(F.col("vendor_id").isNotNull(), F.lit("token_similarity")).alias("method"),
        F.when(F.col("vendor_id").isNotNull(), F.col("score")).cast("double").alias("score"), "orders",
    )
    return by_code.unionByName(_vendors_at_institutions(orders, canon)).unionByName(by_name)
