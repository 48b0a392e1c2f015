"""Approximate and sampled aggregates over flights.

All use Spark's mergeable aggregates (HyperLogLog sketches for distinct counts, the
Greenwald-Khanna summary for percentiles), so each task builds a small sketch and only
sketches are shuffled, however many rows one carrier or airport holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardyjet.functions.measures import is_flown_flag, late_departure

CARRIER = "OP_CARRIER_AIRLINE_ID"
ORIGIN = "ORIGIN_AIRPORT_ID"
DEST = "DEST_AIRPORT_ID"


def _distinct(first: str, second: str, log_size: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(first, second), log_size)).cast("double")


def approx_distinct_routes(flights: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct (origin, destination) pairs per carrier; exact for small groups, within 2% else."""
    rows = flights.filter(F.col(CARRIER).isNotNull() & F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull())
    return rows.groupBy(CARRIER).agg(
        _distinct(ORIGIN, DEST, log_size).alias("ApproxRoutes")
    )


def approx_distinct_flight_numbers(flights: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct (carrier, flight number) pairs departing each origin."""
    rows = flights.filter(
        F.col(ORIGIN).isNotNull() & F.col(CARRIER).isNotNull() & F.col("OP_CARRIER_FL_NUM").isNotNull()
    )
    return rows.groupBy(ORIGIN).agg(
        _distinct(CARRIER, "OP_CARRIER_FL_NUM", log_size).alias("ApproxFlightNumbers")
    )


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate P50/P90/P99 of arrival delay per carrier; rank error at most 1/accuracy."""
    arr = F.col("ArrivalDelay")
    rows = flights.filter(is_flown_flag("IsCancelled") & arr.isNotNull())
    per = rows.groupBy(CARRIER).agg(
        F.count(F.lit(1)).alias("N"),
        F.percentile_approx(arr, [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return per.select(
        CARRIER,
        "N",
        F.col("p")[0].cast("int").alias("P50"),
        F.col("p")[1].cast("int").alias("P90"),
        F.col("p")[2].cast("int").alias("P99"),
    )


def heavy_hitter_routes(flights: DataFrame, support: float = 0.005) -> DataFrame:
    """Routes carrying at least ``support`` of all rows that have both airport codes.

    Route counts come from one partial aggregation (exact, so well within any error
    bound); only the total crosses to the driver, as one number.
    """
    rows = flights.filter(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull())
    routes = rows.groupBy(ORIGIN, DEST).agg(F.count(F.lit(1)).alias("ApproxFlights")).checkpoint(eager=True)
    total = routes.agg(F.sum("ApproxFlights")).first()[0] or 0
    return routes.filter(F.col("ApproxFlights") >= F.lit(support * total))


def sampled_delay_rate(flights: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Late-departure share per carrier estimated from a Bernoulli sample of flown flights.

    Gives the sample size, the estimate and its standard error sqrt(p(1-p)/n).
    """
    sample = flights.filter(is_flown_flag("IsCancelled")).sample(withReplacement=False, fraction=fraction, seed=seed)
    per = sample.groupBy(CARRIER).agg(
        F.count(F.lit(1)).alias("SampledFlights"),
        F.sum(late_departure("DepartureDelay")).alias("SampledLate"),
    )
    share = F.col("SampledLate") / F.col("SampledFlights")
    return per.select(
        CARRIER,
        "SampledFlights",
        "SampledLate",
        share.alias("EstimatedShare"),
        F.sqrt(share * (1 - share) / F.col("SampledFlights")).alias("StdError"),
    )


def airline_route_overlap_sketch(normalized: DataFrame, min_similarity: float = 0.05, tolerance: float = 0.02) -> DataFrame:
    """Pairs of carriers that fly similar sets of directed routes: ``AirlineA < AirlineB, ApproxJaccard``.

    Similarity is the number of routes that both fly over the number that either flies. Reported values are
    within ``tolerance`` of it, and exact for carriers with fewer routes than a sketch holds.

    Each carrier's routes are condensed twice. MinHash values, the smallest hash in each of many bins, find
    the pairs: carriers meet only where they agree in one, which two that are as similar as ``min_similarity``
    miss about once in ten million pairs. Theta sketches then measure the pairs that met.
    """
    route = ["ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]
    flown = F.col("OP_CARRIER_AIRLINE_ID").isNotNull() & (F.col(route[0]) != F.col(route[1]))
    routes = normalized.where(flown).select(F.col("OP_CARRIER_AIRLINE_ID").alias("airline"), F.xxhash64(*route).alias("route")).distinct()

    rounds, bins = 8, math.ceil(4 / (min_similarity + tolerance))
    hashes = routes.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds)))).withColumn("hash", F.xxhash64("round", "route"))
    band = ["round", F.pmod("hash", F.lit(bins)).alias("bin")]
    least = hashes.groupBy("airline", *band).agg(F.min("hash").alias("least"))
    left, right = (least.select("round", "bin", "least", F.col("airline").alias(name)) for name in ("AirlineA", "AirlineB"))
    pairs = left.join(right, ["round", "bin", "least"]).where("AirlineA < AirlineB").select("AirlineA", "AirlineB").distinct()

    # six standard deviations of the estimate stay within the tolerance
    size = math.ceil(math.log2((6 * 0.5 / tolerance) ** 2))
    sketches = routes.groupBy("airline").agg(F.theta_sketch_agg("route", size).alias("sketch"))
    for name in ("AirlineA", "AirlineB"):
        pairs = pairs.join(sketches.select(F.col("airline").alias(name), F.col("sketch").alias(f"of{name}")), name)
    both = F.theta_sketch_estimate(F.theta_intersection("ofAirlineA", "ofAirlineB"))
    either = F.theta_sketch_estimate(F.theta_union("ofAirlineA", "ofAirlineB", size))
    return pairs.select("AirlineA", "AirlineB", (both / either).alias("ApproxJaccard")).where(F.col("ApproxJaccard") >= min_similarity)
