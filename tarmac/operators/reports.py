"""Grouped delay reports over cleaned rows.

Each report is one aggregation: partial counts are combined on the map side,
so the hub airport or the largest carrier costs no more than any other key.
Groups without rows are absent, never reported as zero. Counts are not
rates unless the column says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import CANCELLATION_REASONS, class_name, weekday_name
from tarmac.operators.joins import broadcast_if_small


def months_in_range(df: DataFrame, month: str = "MONTH", lo: int = 1, hi: int = 12) -> DataFrame:
    """Keep months lo..hi inclusive; null and out-of-range months go."""
    return df.where(F.col(month).between(lo, hi))


def count_by(df: DataFrame, key: str, ordered: bool = True) -> DataFrame:
    """Rows per key value (null is its own group), sorted by key, nulls first."""
    out = df.groupBy(key).count()
    return out.orderBy(F.col(key).asc_nulls_first()) if ordered else out


def positives_by(df: DataFrame, label: str, key: str, ordered: bool = True) -> DataFrame:
    """Rows with label 1 per key value; keys without such rows are absent."""
    return count_by(df.where(F.col(label) == 1), key, ordered)


def mean_by(df: DataFrame, key: str, measure: str, alias: str) -> DataFrame:
    """Arithmetic mean of ``measure`` per key value."""
    return df.groupBy(key).agg(F.avg(measure).alias(alias))


def delayed_count(label: str) -> Column:
    return F.count_if(F.col(label) == 1)


def rates_by(df: DataFrame, keys: list[str | Column], label: str) -> DataFrame:
    """Per group: flights (rows), delayed (label 1) and delay_rate = delayed / flights."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("flights"), delayed_count(label).alias("delayed"))
              .withColumn("delay_rate", F.col("delayed") / F.col("flights")))


def delays_by_weekday(df: DataFrame, label: str, weekday: str = "DAY_OF_WEEK") -> DataFrame:
    """Delayed rows per weekday with day names; a null weekday is its own first row."""
    counts = df.where(F.col(label) == 1).groupBy(weekday).count()
    return (counts.select(weekday, weekday_name(weekday).alias("day_name"), "count")
                  .orderBy(F.col(weekday).asc_nulls_first()))


def mean_distance_by_label(df: DataFrame, label: str, distance: str = "DISTANCE") -> DataFrame:
    """Mean distance per class, with the class name."""
    return (df.groupBy(label)
              .agg(F.avg(distance).alias("avg_distance"))
              .select(label, class_name(label).alias("class_name"), "avg_distance"))


def route_summary(df: DataFrame, airports: DataFrame, label: str, origin: str, dest: str,
                  distance: str = "DISTANCE") -> DataFrame:
    """Per directed route: flights, delayed, delay_rate, mean distance and airport codes.

    The flights are aggregated per route before the lookup, so the join sees
    one row per route and the airport table is broadcast only after a size check.
    """
    routes = (df.groupBy(origin, dest)
                .agg(F.count(F.lit(1)).alias("flights"),
                     delayed_count(label).alias("delayed"),
                     F.avg(distance).alias("avg_distance"))
                .withColumn("delay_rate", F.col("delayed") / F.col("flights")))
    codes = broadcast_if_small(
        airports.select(F.col("airport_id").cast("string").alias("id"), F.col("code")))
    o = codes.select(F.col("id").alias(origin), F.col("code").alias("origin_code"))
    d = codes.select(F.col("id").alias(dest), F.col("code").alias("dest_code"))
    return (routes.join(o, on=origin, how="left")
                  .join(d, on=dest, how="left")
                  .select(origin, dest, "origin_code", "dest_code", "flights", "delayed",
                          "delay_rate", "avg_distance"))


def top_delayed_routes(df: DataFrame, label: str, origin: str, dest: str, k: int = 20) -> DataFrame:
    """The k routes with the most delayed rows, ranked 1..k.

    Ties go to the smaller origin, then destination, compared as numbers.
    Only routes with at least one delayed row are ranked. The top-k runs on
    the per-route aggregate, and the final ranking window sees only k rows.
    """
    order = [F.col("delayed").desc(),
             F.col(origin).cast("decimal(38,0)").asc(), F.col(dest).cast("decimal(38,0)").asc(),
             F.col(origin).asc(), F.col(dest).asc()]
    routes = (df.groupBy(origin, dest)
                .agg(delayed_count(label).alias("delayed"), F.count(F.lit(1)).alias("flights"))
                .where(F.col("delayed") > 0))
    top = routes.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
               .select("rank", origin, dest, "delayed", "flights")
               .orderBy("rank"))


def flight_report(df: DataFrame, label: str, month: str = "MONTH", weekday: str = "DAY_OF_WEEK",
                  distance: str = "DISTANCE") -> DataFrame:
    """The four delay reports in one long table: report, key_value, label, value.

    The rows are scanned once, into one aggregate over (month, weekday, label)
    of at most a few hundred rows; each of those gives its share to every
    report it belongs to, and one more aggregate sums the shares.
    """
    cube = (df.groupBy(month, weekday, label)
              .agg(F.count(F.lit(1)).alias("n"), F.sum(distance).alias("dist")))

    def share(report: str, key: str) -> Column:
        return F.struct(F.lit(report).alias("report"), F.col(key).cast("int").alias("key_value"), "n", "dist")

    always = F.array(share("rows_by_month", month), share("mean_distance_by_label", label))
    if_delayed = F.array(share("delays_by_month", month), share("delays_by_weekday", weekday))
    shares = cube.select(F.inline(F.when(F.col(label) == 1, F.concat(always, if_delayed)).otherwise(always)))
    rows, report = F.sum("n").cast("double"), F.col("report")
    return (shares.groupBy("report", "key_value")
                  .agg(F.when(report == "mean_distance_by_label", F.sum("dist") / rows).otherwise(rows).alias("value"))
                  .select("report", "key_value",
                          F.when(report == "delays_by_weekday", weekday_name("key_value"))
                           .when(report == "mean_distance_by_label", class_name("key_value")).alias("label"), "value")
                  .orderBy("report", F.col("key_value").asc_nulls_first()))


def departure_hour(hhmm: str = "CRS_DEP_TIME") -> Column:
    """Hour 0..23 of an hhmm local time; 2400 is hour 0 of the next day."""
    return (F.floor(F.col(hhmm) / 100) % 24).cast("int")


def named_by_period(df: DataFrame, names: DataFrame, code: str, date: str, label: str,
                    name_code: str = "carrier_code", name: str = "carrier_name",
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Flights, delayed and delay rate per code under the name valid on each row's date.

    Rows are first aggregated per (code, date), so the date-range lookup
    joins at most one row per code and day; the name table is broadcast only
    after a size check. Codes without a valid name keep a null name.
    """
    daily = (df.groupBy(code, date)
               .agg(F.count(F.lit(1)).alias("flights"), delayed_count(label).alias("delayed")))
    periods = broadcast_if_small(names.select(
        F.col(name_code).alias("__code"), F.col(name).alias(name),
        F.col(valid_from).alias("__from"), F.col(valid_to).alias("__to")))
    cond = ((F.col(code) == F.col("__code")) & (F.col(date) >= F.col("__from"))
            & (F.col("__to").isNull() | (F.col(date) <= F.col("__to"))))
    joined = daily.join(periods, cond, "left")
    return (joined.groupBy(code, name)
                  .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
                  .withColumn("delay_rate", F.col("delayed") / F.col("flights")))


def delivery_lag(df: DataFrame, file: str = "source_file", date: str = "FL_DATE",
                 loaded: str = "ingested_at", late_months: int = 2) -> DataFrame:
    """Per delivered file: rows, rows loaded ``late_months`` or more months after
    their flight month, and the largest lag in months."""
    lag = ((F.year(loaded) * 12 + F.month(loaded)) - (F.year(date) * 12 + F.month(date))).cast("int")
    return (df.withColumn("__lag", lag)
              .groupBy(file)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("__lag") >= late_months).alias("late_rows"),
                   F.max("__lag").alias("max_lag_months")))


def rates_by_lookup_state(df: DataFrame, airports: DataFrame, label: str, airport: str,
                          hub_share_bp: int = 500) -> DataFrame:
    """Flights, delayed and delay rate per (state, hub) of the row's airport.

    Rows are aggregated per airport first, so the lookup and the hub test see
    one row per airport whatever the data size; that aggregate is
    checkpointed once for both the total and the join. An airport is a hub
    when it has at least ``hub_share_bp`` basis points of all rows (integer
    arithmetic, no rounding). Airports missing from the lookup keep a null
    state; an id listed twice takes its smallest state code.
    """
    per_airport = broadcast_if_small(
        df.groupBy(airport).agg(F.count(F.lit(1)).alias("flights"), delayed_count(label).alias("delayed")),
        materialize=True)
    total = per_airport.agg(F.sum("flights")).first()[0] or 0
    states = broadcast_if_small(
        airports.groupBy(F.col("airport_id").cast("string").alias(airport))
                .agg(F.min("state_code").alias("state_code")))
    return (per_airport.join(states, on=airport, how="left")
                       .withColumn("is_hub", F.col("flights") * 10000 >= F.lit(total * hub_share_bp))
                       .groupBy("state_code", "is_hub")
                       .agg(F.count(F.lit(1)).alias("airports"), F.sum("flights").alias("flights"),
                            F.sum("delayed").alias("delayed"))
                       .withColumn("delay_rate", F.col("delayed") / F.col("flights")))


def cancellations_by(df: DataFrame, key: str | Column, cancelled: str = "CANCELLED",
                     diverted: str = "DIVERTED", code: str = "CANCELLATION_CODE") -> DataFrame:
    """Per key: legs, cancelled and diverted legs, their rates, and cancelled legs
    per reason code (one column per known code, ``cancelled_<reason>``).

    One aggregation with map-side partial counts, so a dominant key costs no
    more than any other. A flag counts when it equals 1.
    """
    reason = F.upper(F.trim(F.col(code)))
    is_cancelled = F.col(cancelled) == 1
    per_reason = [F.count_if(is_cancelled & (reason == F.lit(c))).alias(f"cancelled_{name}")
                  for c, name in CANCELLATION_REASONS.items()]
    return (df.groupBy(key)
              .agg(F.count(F.lit(1)).alias("flights"), F.count_if(is_cancelled).alias("cancelled"),
                   F.count_if(F.col(diverted) == 1).alias("diverted"), *per_reason)
              .withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))
              .withColumn("divert_rate", F.col("diverted") / F.col("flights")))


def nearest_rank_quantiles(df: DataFrame, keys: list[str], value: str,
                           percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Per group: row count, mean and exact nearest-rank percentiles of ``value``.

    The p-th percentile is the smallest value whose running count reaches
    ceil(n * p / 100). Values are first counted per (group, value) with
    map-side combining, so the ranking window holds one row per distinct value
    of a group, not one per input row: a hot group costs its number of
    distinct values. Null values are left out.
    """
    hist = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("__cum", F.sum("__n").over(running))
                  .withColumn("__total", F.sum("__n").over(group)))
    cuts = [F.min(F.when(F.col("__cum") >= F.expr(f"(__total * {p} + 99) div 100"), F.col(value)))
             .alias(f"p{p}") for p in percents]
    return (ranked.groupBy(*keys)
                  .agg(F.sum("__n").alias("n"),
                       (F.sum(F.col(value) * F.col("__n")) / F.sum("__n")).alias("mean"), *cuts))


def previous_leg_delays(df: DataFrame, aircraft: str, day: str, order: list[str], arrival: str,
                        label: str, late_minutes: int = 15) -> DataFrame:
    """Departure delays grouped by how the same aircraft's previous leg of the day arrived.

    Each row is a flown leg. Legs of one aircraft and day are ordered by
    ``order``; the class of a leg is ``first_leg`` (no earlier leg that day),
    ``prev_late`` (previous arrival ``late_minutes`` or more late),
    ``prev_on_time`` or ``prev_unknown`` (previous leg has no arrival delay).
    Per class: legs, labelled legs (label 0 or 1), delayed legs (label 1) and
    delay_rate = delayed / labelled.

    The window is partitioned by (aircraft, day), so its largest task holds
    one aircraft's legs of one day whatever the data size or the skew of
    carriers and airports; the final grouping has four keys and combines on
    the map side.
    """
    w = Window.partitionBy(aircraft, day).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev_arrival = F.lag(arrival).over(w)
    has_previous = F.lag(F.lit(1)).over(w).isNotNull()
    previous = (F.when(~has_previous, "first_leg")
                 .when(prev_arrival.isNull() | F.isnan(prev_arrival), "prev_unknown")
                 .when(prev_arrival >= late_minutes, "prev_late")
                 .otherwise("prev_on_time"))
    y = F.col(label)
    return (df.select(previous.alias("previous_leg"), y.alias("__y"))
              .groupBy("previous_leg")
              .agg(F.count(F.lit(1)).alias("legs"),
                   F.count_if(F.col("__y").isin(0, 1)).alias("labelled"),
                   F.count_if(F.col("__y") == 1).alias("delayed"))
              .withColumn("delay_rate", F.col("delayed") / F.when(F.col("labelled") > 0, F.col("labelled"))))


def ranked_within(df: DataFrame, group: str, key: str, label: str) -> DataFrame:
    """Per (group, key): flights, delayed and delay rate, with ``rank`` 1 for the
    highest delay rate inside each group (ties go to the smaller key).

    The ranking window runs over the aggregate, one row per (group, key),
    never over the input rows.
    """
    rates = rates_by(df, [group, key], label)
    order = Window.partitionBy(group).orderBy(F.col("delay_rate").desc(), F.col(key).asc_nulls_last())
    return (rates.withColumn("rank", F.row_number().over(order).cast("int"))
                 .select(group, "rank", key, "flights", "delayed", "delay_rate"))


def adjusted_positives(df: DataFrame, label: str, group: str, strata: list[str]) -> DataFrame:
    """Per group: rows, positives, and the positives to expect from the strata its rows are in.

    A row's expected value is the share of positives among all rows of its
    stratum, whatever their group, so groups are compared as if all worked
    under the same conditions. Rows are counted per group and stratum first;
    all else works on those few counts.
    """
    cells = df.groupBy(group, *strata).agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("positives"))
    same = Window.partitionBy(*strata)
    expected = F.col("n") * F.sum("positives").over(same) / F.sum("n").over(same)
    return (cells.withColumn("expected", expected).groupBy(group)
            .agg(F.sum("n").alias("rows"), F.sum("positives").alias("positives"), F.sum("expected").alias("expected")))


def rate_trend(df: DataFrame, label: str, keys: list[str], period: str) -> DataFrame:
    """Per key and period: rows, positives, their rate, the nearest earlier period with rows, and the change since then."""
    counts = df.groupBy(*keys, period).agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    rated = counts.withColumn("rate", F.col("positives") / F.col("rows"))
    in_order = Window.partitionBy(*keys).orderBy(period)
    return rated.withColumn("previous", F.lag(period).over(in_order)).withColumn("change", F.col("rate") - F.lag("rate").over(in_order))
