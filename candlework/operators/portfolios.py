"""Risk analysis of watchlists as equal-weight portfolios.

Joining members to their returns has a large fan-out, which Spark cannot anticipate when sizing tasks. The output rows
are therefore counted first and salted (the ``*_lane`` columns), so more watchlists mean more tasks, not larger ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlework.operators.market import compute_daily_returns
from candlework.operators.relational import keep_symbols
from candlework.operators.segments import get_max_rows_per_task
from candlework.scratch import materialize
from candlework.session import get_target_parallelism

# Below this volatility, a watchlist has no risk to attribute and its risk shares are null.
MIN_VOLATILITY = 1e-9
# Salt buckets are hash-partitioned, so use several small buckets per task to keep partitions balanced.
_SALT_BUCKETS_PER_TASK = 4

_SALTED_SYMBOL_KEY = ["ts_code", "symbol_lane"]
_SALTED_LIST_KEY = ["list_id", "list_lane"]


def compute_risk_contributions(
    watchlists: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Compute each watchlist's volatility and each member's share of its variance.

    Members are a watchlist's distinct codes with at least one return. A missing return on one of the watchlist's dates
    counts as zero. Shares are derived from each member's covariance with the portfolio, avoiding a pairwise self-join.
    """
    returns = materialize(compute_daily_returns(keep_symbols(daily_bars, watchlists)))
    members, n_partitions = _plan_salting(
        keep_symbols(watchlists.select("list_id", "ts_code").distinct(), returns),
        returns,
    )
    list_date_key = [*_SALTED_LIST_KEY, "trade_date"]
    total_return = F.sum("daily_return")
    daily_totals = (
        _join_member_returns(members, returns, n_partitions)
        .groupBy(*list_date_key)
        .agg(total_return.alias("total"))
    )
    moments = daily_totals.groupBy("list_id").agg(
        F.count("*").alias("n_dates"),
        F.avg("total").alias("mean"),
        F.var_samp("total").alias("variance"),
    )
    list_stats = materialize(
        moments.join(
            members.groupBy("list_id").agg(F.count("*").alias("n_members")), "list_id"
        )
    )

    member_returns = _join_member_returns(
        materialize(members.join(list_stats.select("list_id", "mean"), "list_id")),
        returns,
        n_partitions,
    )
    deviations = member_returns.withColumn(
        "swing", total_return.over(Window.partitionBy(*list_date_key)) - F.col("mean")
    )
    partial_sums = deviations.groupBy(*_SALTED_LIST_KEY, "ts_code").agg(
        F.sum(F.col("daily_return") * F.col("swing")).alias("part")
    )
    # A large watchlist's partial sums span many tasks. Materializing lets them combine map-side before the shuffle.
    cross_products = (
        materialize(partial_sums)
        .groupBy("list_id", "ts_code")
        .agg(F.sum("part").alias("product"))
    )

    volatility = F.sqrt("variance") / F.col("n_members")
    risk_share = F.when(
        volatility >= MIN_VOLATILITY,
        F.try_divide("product", (F.col("n_dates") - 1) * F.col("variance")),
    )
    return cross_products.join(list_stats, "list_id").select(
        "list_id",
        "ts_code",
        "n_members",
        "n_dates",
        volatility.alias("list_volatility"),
        risk_share.alias("risk_share"),
    )


def _plan_salting(members: DataFrame, returns: DataFrame) -> tuple[DataFrame, int]:
    """Return the members with ``symbol_lane`` and their watchlist's ``n_list_lanes``, and the partition count to use.

    Symbols in many watchlists are salted by watchlist, and large watchlists are salted by date.
    """
    max_rows_per_task = get_max_rows_per_task(members.sparkSession)
    member_counts = materialize(
        members.join(returns.groupBy("ts_code").count(), "ts_code")
    )
    n_joined_rows = member_counts.agg(F.sum("count")).first()[0] or 0
    n_salt_buckets = F.ceil(F.sum("count") * _SALT_BUCKETS_PER_TASK / max_rows_per_task)
    symbol_salt = F.pmod(F.xxhash64("list_id"), "n_symbol_lanes").alias("symbol_lane")
    salted_members = (
        member_counts.join(
            member_counts.groupBy("ts_code").agg(
                n_salt_buckets.alias("n_symbol_lanes")
            ),
            "ts_code",
        )
        .join(
            member_counts.groupBy("list_id").agg(n_salt_buckets.alias("n_list_lanes")),
            "list_id",
        )
        .select("list_id", "ts_code", "n_list_lanes", symbol_salt)
    )
    return materialize(salted_members), max(
        get_target_parallelism(members.sparkSession),
        n_joined_rows // max_rows_per_task + 1,
    )


def _join_member_returns(
    members: DataFrame, returns: DataFrame, n_partitions: int
) -> DataFrame:
    """Join members to their returns, partitioned by ``list_id`` and ``list_lane``, with each list date in one bucket."""
    replicated_returns = returns.join(
        members.select(*_SALTED_SYMBOL_KEY).distinct(), "ts_code"
    ).repartition(n_partitions, *_SALTED_SYMBOL_KEY)
    member_returns = replicated_returns.join(
        members.repartition(n_partitions, *_SALTED_SYMBOL_KEY).hint("shuffle_hash"),
        _SALTED_SYMBOL_KEY,
    )
    list_salt = F.pmod(F.unix_date("trade_date"), "n_list_lanes")
    return member_returns.withColumn("list_lane", list_salt).repartition(
        n_partitions, *_SALTED_LIST_KEY
    )
