"""Instrument master and per-symbol baseline.

Both files are maintained by hand and are dirty: repeated rows, old symbols,
stray spaces and lower case.  A symbol is compared in its canonical form
(trimmed, upper-cased).  A token is usable only when its rows name exactly one
canonical symbol; a baseline stock is usable only when its rows agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import WIDTH_FACTORS, canonical_symbol, check_width, floor_div
from tickwatch.operators.joins import join_dimension


def _master_rows(master: DataFrame) -> DataFrame:
    return master.select("token", canonical_symbol("symbol").alias("symbol"), "series")


def usable_token_master(master: DataFrame) -> DataFrame:
    """One row per usable token with its canonical symbol.

    Rows without a symbol are ignored; a token whose remaining rows name two
    or more canonical symbols is ambiguous and left out.  ``series`` is kept
    when all the token's remaining rows agree on it, else NULL.
    """
    rows = _master_rows(master).where(F.col("symbol").isNotNull())
    per_token = rows.groupBy("token").agg(
        F.countDistinct("symbol").alias("n_symbols"),
        F.min("symbol").alias("symbol"),
        F.countDistinct("series").alias("n_series"),
        F.count("series").alias("n_with_series"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("series").alias("series"),
    )
    agreed = (F.col("n_series") == 1) & (F.col("n_with_series") == F.col("n_rows"))
    return per_token.where(F.col("n_symbols") == 1).select(
        "token", "symbol", F.when(agreed, F.col("series")).alias("series")
    )


def token_master_conflicts(master: DataFrame) -> DataFrame:
    """Tokens with a problem: ambiguous symbols, no symbol, or repeated rows."""
    rows = _master_rows(master)
    per_token = rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("symbol")).alias("symbols"),
    )
    n_symbols = F.size("symbols")
    problem = (
        F.when(n_symbols >= 2, F.lit("ambiguous"))
        .when(n_symbols == 0, F.lit("no_symbol"))
        .when(F.col("n_rows") > 1, F.lit("repeated"))
    )
    return per_token.withColumn("problem", problem).where(F.col("problem").isNotNull())


def token_reasons(master: DataFrame) -> DataFrame:
    """Why a token present in the master cannot be named: 'no_symbol' or 'ambiguous'."""
    per_token = _master_rows(master).groupBy("token").agg(F.countDistinct("symbol").alias("n_symbols"))
    reason = F.when(F.col("n_symbols") == 0, F.lit("no_symbol")).when(F.col("n_symbols") >= 2, F.lit("ambiguous"))
    return per_token.select("token", reason.alias("reason")).where(F.col("reason").isNotNull())


def usable_baseline(baseline: DataFrame) -> DataFrame:
    """One row per usable canonical stock with its daily measures.

    Exact repeats count once; a stock stated by two or more different rows is
    left out, since it cannot be told which is right.
    """
    rows = baseline.select(
        canonical_symbol("stock").alias("symbol"), "normean_quantity", "normean_trd"
    ).where(F.col("symbol").isNotNull())
    distinct_rows = rows.distinct()
    per_stock = distinct_rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.first("normean_quantity").alias("normean_quantity"),
        F.first("normean_trd").alias("normean_trd"),
    )
    return per_stock.where(F.col("n_versions") == 1).drop("n_versions")


def baseline_conflicts(baseline: DataFrame) -> DataFrame:
    """Canonical stocks stated by two or more different rows."""
    rows = baseline.select(canonical_symbol("stock").alias("symbol"), "normean_quantity", "normean_trd")
    distinct_rows = rows.where(F.col("symbol").isNotNull()).distinct()
    return distinct_rows.groupBy("symbol").count().where(F.col("count") > 1).select("symbol")


def scaled_baseline(baseline: DataFrame, width: int, doubled: bool = False) -> DataFrame:
    """Per-bar baseline: daily values floored by the number of bars in a session.

    With ``doubled`` the floored value is multiplied by two (the 2x alert
    variant); the floor comes first, so a daily 374 trades gives 0 at width 1.
    """
    factor = WIDTH_FACTORS[check_width(width)]
    multiple = 2 if doubled else 1
    usable = usable_baseline(baseline)
    return usable.select(
        F.lit(width).cast("int").alias("width"),
        "symbol",
        (floor_div("normean_quantity", F.lit(factor)) * multiple).alias("normean_quantity"),
        (floor_div("normean_trd", F.lit(factor)) * multiple).alias("normean_trd"),
    )


def scaled_baselines(baseline: DataFrame, widths=(1, 5), doubled: bool = False) -> DataFrame:
    """Per-bar baselines for several widths at once, one row per width and stock."""
    usable = usable_baseline(baseline)
    factors = F.array(*[F.struct(F.lit(w).alias("width"), F.lit(WIDTH_FACTORS[check_width(w)]).alias("f")) for w in widths])
    multiple = 2 if doubled else 1
    per_width = usable.withColumn("w", F.explode(factors))
    return per_width.select(
        F.col("w.width").cast("int").alias("width"),
        "symbol",
        (floor_div("normean_quantity", "w.f") * multiple).alias("normean_quantity"),
        (floor_div("normean_trd", "w.f") * multiple).alias("normean_trd"),
    )


def baseline_coverage(master: DataFrame, baseline: DataFrame) -> DataFrame:
    """For every symbol of a usable token or a baseline stock, whether its baseline can be used."""
    tokens = usable_token_master(master).select("symbol").distinct().withColumn("in_master", F.lit(True))
    stocks = baseline.select(canonical_symbol("stock").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    conflicts = baseline_conflicts(baseline).withColumn("conflict", F.lit(True))
    usable = usable_baseline(baseline).withColumn("has_row", F.lit(True))
    symbols = tokens.select("symbol").unionByName(stocks).distinct()
    joined = (
        symbols.join(tokens, "symbol", "left")
        .join(stocks.withColumn("in_baseline", F.lit(True)), "symbol", "left")
        .join(conflicts, "symbol", "left")
        .join(usable, "symbol", "left")
    )
    in_master = F.coalesce(F.col("in_master"), F.lit(False))
    status = (
        F.when(~in_master, F.lit("no_master"))
        .when(F.col("in_baseline").isNull(), F.lit("missing"))
        .when(F.col("conflict").isNotNull(), F.lit("conflict"))
        .when(F.col("normean_trd").isNull(), F.lit("null_trades"))
        .when(F.col("normean_trd") == 0, F.lit("zero_trades"))
        .when(F.coalesce(F.col("normean_quantity"), F.lit(0)) == 0, F.lit("zero_quantity"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("symbol", in_master.alias("in_master"), status.alias("status"))


def derive_baseline(ticks: DataFrame, master: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Normal daily trades and quantity per symbol, recomputed from tick history.

    ``ticks`` are normalised lines; ``trading_days`` holds one row per file date
    with ``is_trading_day``.  Trades of usable tokens with a known time on
    trading days are summed per token first (a partial aggregate that shrinks
    the data before any join), then named and divided by the number of trading
    days among all file dates.
    """
    days = trading_days.where(F.col("is_trading_day")).select("trade_date")
    n_days = days.select(F.count(F.lit(1))).scalar()
    trades = ticks.where((F.col("msg_type") == "T") & F.col("ts").isNotNull() & F.col("token").isNotNull())
    # One row per calendar day: small whatever the tick volume.
    trades = trades.join(F.broadcast(days), "trade_date", "left_semi")
    per_token = trades.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_trades"), F.coalesce(F.sum("qty"), F.lit(0)).alias("qty")
    )
    named = join_dimension(per_token, usable_token_master(master).select("token", "symbol"), "token")
    per_symbol = named.groupBy("symbol").agg(F.sum("n_trades").alias("n_trades"), F.sum("qty").alias("qty"))
    return per_symbol.select(
        F.col("symbol").alias("stock"),
        floor_div("qty", n_days).alias("normean_quantity"),
        floor_div("n_trades", n_days).alias("normean_trd"),
    )
