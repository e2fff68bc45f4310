"""Mapping from published files to landing folders.

A page's links are kept in a single array, so they can be assigned to folders and numbered without
a join or a window function.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.grouping import collect_sorted_set
from firmlake.operators.joins import is_broadcastable
from firmlake.sources.lake import LakeOrPath, has_table, read_table


@dataclass(frozen=True)
class MultipartTable:
    """A large table published as multiple files, with its link keyword, landing folder and file prefix."""

    keyword: str
    folder: str
    file_prefix: str

    def links(self) -> Column:
        """Return the page's ``links`` that belong to this table, in page order."""
        return F.filter(
            "links", lambda href: multipart_table_folder(href) == self.folder
        )


# Order matters: a link that matches several keywords is assigned to the first matching table.
MULTIPART_TABLES = (
    MultipartTable("EMPRE", "Empresas", "REG_EMPRESAS"),
    MultipartTable("ESTABE", "Estabelecimento", "REG_ESTAB"),
    MultipartTable("SOCIO", "Socios", "REG_SOCIOS"),
)
FILES_PER_TABLE = 10
DIMENSION_FOLDER = "Dimensoes"
LANDING_FOLDERS = (*(table.folder for table in MULTIPART_TABLES), DIMENSION_FOLDER)
LANDING_ROOT = "RAW"

# Folders whose name contains one of these substrings are excluded from freshness checks.
UNWATCHED_FOLDER_PATTERNS = ("RAW", "Simples")

# Maps link tokens to dimension names. Used when the lake has no dim_map table.
DEFAULT_DIMENSIONS = {
    "PAISCSV": "DIM_REG_PAIS",
    "SIMPLES": "DIM_REG_SIMPLES_NACIONAL",
    "CNAECSV": "DIM_REG_ATRIBUTOS_CNAE",
    "MOTICSV": "DIM_REG_MOTIVO_SITUACAO",
    "MUNICCSV": "DIM_REG_MUNICIPIOS",
    "NATJUCSV": "DIM_REG_NATU_JUR",
    "QUALSCSV": "DIM_REG_QUALI_SOCIOS",
}

# Size limit for inlining dim_map as a scalar subquery. Each task needs all of it to match every link to every token.
DIMENSION_MAP_LIMIT_BYTES = 1 << 20


def add_dimensions(runs: DataFrame, lake: LakeOrPath) -> DataFrame:
    """Add ``dimensions``, an array of (``dim``, ``token``) structs for the single-file lookup tables."""
    spark = runs.sparkSession
    if not has_table(spark, lake, "dim_map"):
        return runs.withColumn("dimensions", default_dimensions())
    dim_map = read_table(spark, lake, "dim_map")
    dimensions = dim_map.select(
        collect_sorted_set(F.struct("dim", "token")).alias("dimensions")
    )
    if is_broadcastable(dim_map, DIMENSION_MAP_LIMIT_BYTES):
        return runs.withColumn("dimensions", dimensions.scalar())
    # Too large to broadcast: replicate the map once per hash bucket of runs and use a shuffle join.
    num_buckets = spark.sparkContext.defaultParallelism
    replicated = dimensions.selectExpr(
        "dimensions", f"explode(sequence(0, {num_buckets - 1})) AS _share"
    ).hint("merge")
    return (
        runs.selectExpr("*", f"pmod(hash(run_id), {num_buckets}) AS _share")
        .join(replicated, "_share")
        .drop("_share")
    )


def default_dimensions() -> Column:
    """Return the built-in ``dimensions`` array."""
    pairs = (
        F.expr(f"struct('{dim}' AS dim, '{token}' AS token)")
        for token, dim in DEFAULT_DIMENSIONS.items()
    )
    return F.sort_array(F.array(*pairs))


def multipart_table_folder(href: Column) -> Column:
    """Return the folder of the multipart table that a link matches, or null if there is no match."""
    return F.coalesce(
        *(
            F.when(href.contains(table.keyword), table.folder)
            for table in MULTIPART_TABLES
        )
    )


def landing_folder(href: Column) -> Column:
    """Return a link's landing folder, matching multipart tables before ``dimensions``; null if neither matches."""
    is_dimension = F.exists(
        "dimensions", lambda dimension: href.contains(dimension["token"])
    )
    return F.coalesce(
        multipart_table_folder(href), F.when(is_dimension, DIMENSION_FOLDER)
    )


def dimension_files() -> Column:
    """Resolve ``dimensions`` against a page's ``links``, returning an array of (``dim``, ``href``, ``candidates``).

    Candidates are links that contain the dimension's token and match no multipart table. The last one is used.
    """

    def resolve_link(dimension: Column) -> Column:
        candidates = F.filter(
            "links",
            lambda href: href.contains(dimension["token"])
            & multipart_table_folder(href).isNull(),
        )
        return F.struct(
            dimension["dim"].alias("dim"),
            F.try_element_at(candidates, F.lit(-1)).alias("href"),
            F.size(candidates).cast("long").alias("candidates"),
        )

    return F.transform("dimensions", resolve_link)
