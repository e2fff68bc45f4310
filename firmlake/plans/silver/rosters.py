"""Detect changes in company partners between consecutive landed releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.operators.joins import skew_join
from firmlake.sources.archives import read_archive_lines, parse_records
from firmlake.sources.lake import LakeOrPath, read_table
from firmlake.sources.schemas import COMPANY_KEY
from firmlake.workspace import materialize

_PARTNER_KEY = ["nome_socio", "cnpj_cpf_socio"]


def partner_changes(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """Report the partners who joined or left each company, by the landing date of its partner files.

    A roster is a snapshot of a company's partners, from the extract or from one day's records. Each is diffed against
    the previous one, so neither a company's first roster nor a file that omits the company produces changes.
    """
    partner_exprs = [f"nullif({column}, '') AS {column}" for column in _PARTNER_KEY]
    landed = parse_records(
        read_archive_lines(read_table(spark, lake, "landed_archives"), ["socios"]),
        "socios",
    )
    landed = landed.selectExpr(
        *COMPANY_KEY, "to_date(landed_at) AS day", *partner_exprs
    )
    landed = materialize(landed).dropna(subset=COMPANY_KEY)
    company_keys = landed.select(COMPANY_KEY).distinct()
    initial_partners = skew_join(
        read_table(spark, lake, "socios"), company_keys, COMPANY_KEY, "left_semi"
    )
    members = (
        initial_partners.selectExpr(*COMPANY_KEY, "date(NULL) AS day", *partner_exprs)
        .union(landed)
        .distinct()
    )
    # Wrapping the join key in a struct makes the join null-safe for the extract's null day.
    members = materialize(
        members.select(F.struct(*COMPANY_KEY, "day").alias("roster"), *_PARTNER_KEY)
    )

    # Window partitions stay small: a company has at most one roster per day, regardless of its partner count.
    roster_window = Window.partitionBy("roster.cnpj_basico").orderBy("roster.day")
    rosters = members.select("roster").distinct()
    rosters = rosters.select(
        "roster",
        F.when(F.row_number().over(roster_window) > 1, F.col("roster.day")).alias(
            "since"
        ),
        F.lead("roster.day").over(roster_window).alias("until"),
    )
    # Emit +1 per partner when a roster starts and -1 when the next one starts. Unchanged partners net to zero.
    return (
        skew_join(members, rosters, "roster")
        .selectExpr(
            "roster.cnpj_basico",
            *_PARTNER_KEY,
            "stack(2, since, 1, until, -1) AS (landed_on, step)",
        )
        .where("landed_on IS NOT NULL")
        .groupBy(*COMPANY_KEY, "landed_on", *_PARTNER_KEY)
        .agg(
            F.expr(
                "CASE sum(step) WHEN 1 THEN 'joined' WHEN -1 THEN 'left' END AS change"
            )
        )
        .where("change IS NOT NULL")
    )
