"""Raw feeds: their all-text schemas, loading, and lineage stamping.

Every feed field is text exactly as delivered, followed by two lineage columns,
`load_file_name` and `loaded_at`. Feeds can be read from Parquet (the default)
or from CSV with the declared all-text schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LABELS = "provider_fraud_labels"
BENEFICIARIES = "beneficiaries"
INPATIENT = "inpatient_claims"
OUTPATIENT = "outpatient_claims"
ROSTER = "holdout_roster"
FEEDS = (LABELS, BENEFICIARIES, INPATIENT, OUTPATIENT)

DX_SLOTS = [f"clmdiagnosiscode_{i}" for i in range(1, 11)]
PX_SLOTS = [f"clmprocedurecode_{i}" for i in range(1, 7)]
CHRONIC_FIELDS = [
    "chroniccond_alzheimer",
    "chroniccond_heartfailure",
    "chroniccond_kidneydisease",
    "chroniccond_cancer",
    "chroniccond_obstrpulmonary",
    "chroniccond_depression",
    "chroniccond_diabetes",
    "chroniccond_ischemicheart",
    "chroniccond_osteoporasis",
    "chroniccond_rheumatoidarthritis",
    "chroniccond_stroke",
]

# Feed fields in file order (lineage columns are added by `feed_schema`).
FEED_FIELDS: dict[str, list[str]] = {
    LABELS: ["provider", "potential_fraud"],
    BENEFICIARIES: [
        "beneid", "dob", "dod", "gender", "race", "renaldiseaseindicator", "state", "county",
        "noofmonths_partacov", "noofmonths_partbcov", *CHRONIC_FIELDS,
        "ipannualreimbursementamt", "ipannualdeductibleamt", "opannualreimbursementamt", "opannualdeductibleamt",
    ],
    INPATIENT: [
        "beneid", "claimid", "claimstartdt", "claimenddt", "provider", "inscclaimamtreimbursed",
        "attendingphysician", "operatingphysician", "otherphysician", "admissiondt", "clmadmitdiagnosiscode",
        "deductibleamtpaid", "dischargedt", "diagnosisgroupcode", *DX_SLOTS, *PX_SLOTS,
    ],
    OUTPATIENT: [
        "beneid", "claimid", "claimstartdt", "claimenddt", "provider", "inscclaimamtreimbursed",
        "attendingphysician", "operatingphysician", "otherphysician", *DX_SLOTS, *PX_SLOTS,
        "deductibleamtpaid", "clmadmitdiagnosiscode",
    ],
    ROSTER: ["provider"],
}


def feed_schema(feed: str, lineage: bool = True) -> StructType:
    fields = [StructField(name, StringType(), True) for name in FEED_FIELDS[feed]]
    if lineage and feed != ROSTER:
        fields += [StructField("load_file_name", StringType(), True), StructField("loaded_at", TimestampType(), True)]
    return StructType(fields)


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A raw feed stored as Parquet under `root`, in the declared column order."""
    df = spark.read.parquet(feed_path(root, feed))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in feed_schema(feed, lineage=feed != ROSTER)])


#: Stands for an unquoted empty field while a CSV file is parsed; no text holds it.
NO_VALUE = "\x00no value\x00"


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A raw feed delivered as CSV with a header, stamped with file name and load time.

    Columns are matched by position and values taken as they are. An unquoted empty field becomes NULL and a
    quoted "" stays empty text, so the audit can tell the two apart. Quotes inside a value are doubled. Values may
    hold line breaks, so one task reads a whole file: large feeds should come as many files in one folder.
    """
    df = (
        spark.read.schema(feed_schema(feed, lineage=False))
        .options(header=True, multiLine=True, quote='"', escape='"', nullValue=NO_VALUE, emptyValue="", mode="FAILFAST")
        .csv(path)
    )
    if feed == ROSTER:
        return df
    return df.select("*", F.col("_metadata.file_name").alias("load_file_name"), F.current_timestamp().alias("loaded_at"))


def load_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, root, feed) for feed in FEEDS}
