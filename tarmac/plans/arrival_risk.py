"""How likely scheduled flights are to arrive fifteen or more minutes late.

A logistic regression learns from the flights before a date and scores those from that date
on.  Its inputs are known before the day of departure: calendar, carrier, airports, scheduled
hours, duration and distance.  They are hashed to a vector of fixed size, so carriers and
airports that no earlier flight had are scored by their other inputs.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import read_source
from tarmac.session import run_folder

FLIGHT = ["fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest", "crs_dep_time"]
#: First day whose flights are scored; all earlier ones are learned from.
FIRST_SCORED = date(2021, 1, 1)
#: Places of the hashed vector.
HASHED_SIZE = 1 << 14
#: Strength of the pull of all weights towards 0, in the scale of the summed loss.  It does not
#: grow with the table, so rare values are held back and frequent ones are learned.
PULL = 100.0


def _inputs() -> dict[str, Column]:
    """What the model sees of a flight, every value as a category; NULL is no category."""

    def band(column: str, width: int) -> Column:
        return F.floor(F.col(column) / width).cast("string")

    return {
        "month": F.month("fl_date").cast("string"),
        "weekday": F.dayofweek("fl_date").cast("string"),
        "carrier": F.col("op_carrier"),
        "from": F.col("origin"),
        "to": F.col("dest"),
        "leaves": F.substring("crs_dep_time", 1, 2),
        "arrives": F.substring("crs_arr_time", 1, 2),
        "distance_band": band("distance", 100),
        "duration_band": band("crs_elapsed_time", 15),
    }


def late_risk(flights: DataFrame, first_scored: date = FIRST_SCORED) -> DataFrame:
    """``p_late`` of every distinct flight from ``first_scored`` on.

    Rows without ``arr_del15`` or ``fl_date`` are not learned from; outcomes of scored flights
    are never read.  If rows of one flight differ in schedule or distance, the largest values
    count.  Without any known outcome every flight gets 0.5.
    """
    inputs = _inputs()
    scheduled = ["crs_arr_time", "distance", "crs_elapsed_time"]
    asked = flights.where(F.col("fl_date") >= F.lit(first_scored)).groupBy(*FLIGHT).agg(*[F.max(c).alias(c) for c in scheduled])
    known = flights.where((F.col("fl_date") < F.lit(first_scored)) & F.col("arr_del15").isNotNull())
    # Equal rows become one with a weight, so the rows to fit grow more slowly than the table.
    late = F.col("arr_del15").alias("late")
    learned = known.select(late, *[c.alias(n) for n, c in inputs.items()]).groupBy("late", *inputs).agg(F.count("*").alias("weight"))
    n = known.count()
    if not n:
        return asked.select(*FLIGHT, F.lit(0.5).alias("p_late"))
    hasher = FeatureHasher(inputCols=list(inputs), outputCol="features", numFeatures=HASHED_SIZE)
    regression = LogisticRegression(labelCol="late", weightCol="weight", regParam=PULL / n, standardization=False)
    # A fitted model holds on to the session, which cannot always be sent to tasks.  A stored one does not.
    folder = run_folder(flights.sparkSession, "late-arrival-model")
    regression.fit(hasher.transform(learned)).save(folder)
    model = LogisticRegressionModel.load(folder)
    scored = model.transform(hasher.transform(asked.select(F.struct(*FLIGHT).alias("flight"), *[c.alias(n) for n, c in inputs.items()])))
    return scored.select("flight.*", vector_to_array("probability")[1].alias("p_late"))


def late_arrival_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every flight of the last year to arrive late, learned from the years before."""
    return late_risk(read_source(spark, tables_dir))
