"""Shards in which neighbours along a Hilbert curve lie together.

A reader that wants one language, a few sources and texts of some length should
open few files. Each of these dimensions is cut into ranges that hold about as
many rows each, so every document falls into a cell of a grid. A Hilbert curve
runs through all cells and always steps to a neighbouring one. Documents are
sorted along it, and the sorted row is cut into runs of equal length: the
shards. Each of them covers a small range in every dimension at once, which a
sort by one column and then the next can't give.

All of it is column expressions, a sort and a few small aggregates.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, BooleanType, DateType, StringType

from hirelens.llm.storage import stored
from hirelens.sources.tables import table_path

SHARDS = 24
#: Each dimension is cut into 2**GRID_BITS ranges.
GRID_BITS = 5
#: Bytes of a text value that order it, after those that all values share; a double holds them exactly.
ORDER_BYTES = 6
#: Added to the size of each document, for its id.
ID_BYTES = 8
#: The lower bits of monotonically_increasing_id() count the rows of a partition.
_POSITION_BITS = 33


def _curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """The curve's digit, and the orientation inside, for each orientation and half-space.

    An orientation is the corner where the curve enters a cube and the axis
    along which it leaves. Both follow from the Gray code that visits the
    cube's parts.
    """
    parts = 1 << dimensions

    def turned(bits: int, by: int) -> int:
        by %= dimensions
        return ((bits << by) | (bits >> (dimensions - by))) & (parts - 1)

    gray = [i ^ (i >> 1) for i in range(parts)]
    enters = [0] + [gray[(i - 1) // 2 * 2] for i in range(1, parts)]
    ones = [(~i & (i + 1)).bit_length() - 1 for i in range(parts)]  # how many ones end the number
    leaves = [0] + [ones[i if i % 2 else i - 1] % dimensions for i in range(1, parts)]
    digits, inside = [], []
    for corner in range(parts):
        for axis in range(dimensions):
            for part in range(parts):
                digit = gray.index(turned(part ^ corner, -(axis + 1)))
                digits.append(digit)
                inside.append((corner ^ turned(enters[digit], axis + 1)) * dimensions + (axis + leaves[digit] + 1) % dimensions)
    return digits, inside


def hilbert_index(coordinates: list[Column], bits: int = GRID_BITS) -> Column:
    """Place along the Hilbert curve of a cell with whole coordinates below ``2**bits``."""
    parts = 1 << len(coordinates)
    digits, inside = (F.expr(f"array({', '.join(map(str, table))})") for table in _curve_steps(len(coordinates)))
    # From the whole cube inwards: in which half the cell lies along each axis.
    halves = F.array(*(sum((F.shiftright(c, level).bitwiseAND(1) * (1 << axis) for axis, c in enumerate(coordinates)), F.lit(0))
                       for level in reversed(range(bits))))

    def descend(at: Column, half: Column) -> Column:
        step = (at["orientation"] * parts + half + 1).cast("int")
        return F.struct((at["place"] * parts + F.element_at(digits, step)).alias("place"), F.element_at(inside, step).alias("orientation"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("orientation"))
    return F.aggregate(halves, start, descend, lambda at: at["place"])


def _on_grid(rows: DataFrame, dimensions: list[str], bits: int) -> tuple[DataFrame, list[str]]:
    """Adds a column for each dimension that tells in which of ``2**bits`` ranges a row lies.

    Ranges end at quantiles of all rows, so a common value takes up several.
    Nulls lie in the first range.
    """
    kinds = {d: rows.schema[d].dataType for d in dimensions}
    texts = [d for d in dimensions if isinstance(kinds[d], (StringType, BinaryType))]
    shared = dict.fromkeys(texts, 0)
    if texts:
        ends = rows.agg(*(pick(F.col(d).cast("binary")).alias(f"{pick.__name__}_{d}") for d in texts for pick in (F.min, F.max))).first()
        shared = {d: len(commonprefix([bytes(ends[f"{end}_{d}"] or b"") for end in ("min", "max")])) for d in texts}

    def number(d: str) -> Column:
        if d in shared:
            head = F.hex(F.substring(F.col(d).cast("binary"), shared[d] + 1, ORDER_BYTES))
            return F.conv(F.rpad(head, 2 * ORDER_BYTES, "0"), 16, 10).cast("double")
        if isinstance(kinds[d], DateType):
            return F.unix_date(d).cast("double")
        return F.col(d).cast("int" if isinstance(kinds[d], BooleanType) else kinds[d]).cast("double")

    numbers = {f"__number{i}": number(d) for i, d in enumerate(dimensions)}
    coordinates = {f"__coordinate{i}": n for i, n in enumerate(numbers)}
    numbered, ranges = rows.withColumns(numbers), 1 << bits
    cuts = numbered.agg(*(F.percentile_approx(n, [i / ranges for i in range(1, ranges)], 10_000).alias(n) for n in numbers)).first()

    def passed(n: str) -> Column:
        ends = F.array(*map(F.lit, cuts[n] or [])).cast("array<double>")
        return F.when(F.col(n).isNull(), 0).otherwise(F.size(F.filter(ends, lambda end: F.col(n) > end)))

    return numbered.withColumns({c: passed(n) for c, n in coordinates.items()}).drop(*numbers), list(coordinates)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``rank``, from 0, in the given order over all rows, and ``total``, their number.

    Tasks sort ranges of the order and number their own rows. Each range then
    begins where the ones before it end. ``order`` must tell any two rows apart,
    so that no range has to hold more than its share.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = stored(rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("__range"), F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1).alias("__place")), "shard-order")
    # One row for each shuffle partition: small enough for one task, and for every task.
    lengths = in_order.groupBy("__range").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begins = lengths.select("__range", F.sum("n").over(everything).alias("total"),
                            (F.sum("n").over(everything.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("begin"))
    return in_order.join(F.broadcast(begins), "__range").withColumn("rank", F.col("begin") + F.col("__place")).drop("__range", "__place", "begin")


def assign_shards(documents: DataFrame, dimensions: tuple[str, ...] = ("lang", "source", "size"), shards: int = SHARDS) -> DataFrame:
    """The shard of every document, and its place there.

    ``documents`` needs ``doc_id``, ``text`` and the ``dimensions``, which may be
    texts, numbers, dates, timestamps or booleans. ``size`` is the text's bytes
    and those of the id, whether or not the table has such a column. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, which counts
    from 0 in each shard. Shards differ by one row at most.

    Copies with equal dimensions follow each other. A null text counts as empty.
    Null dimensions come first. Repeated rows get a place each. An empty table
    gives an empty one.
    """
    own = [d for d in dimensions if d != "size"]
    text = F.coalesce("text", F.lit("")).cast("binary")
    # Texts are read once. The row's number tells repeated rows apart.
    rows = stored(documents.select("doc_id", (F.octet_length(text).cast("long") + ID_BYTES).alias("size"), F.crc32(text).alias("text_crc32"),
                                   *(F.col(d).alias(f"__{d}") for d in own), F.monotonically_increasing_id().alias("__row")), "shard-rows")
    placed, coordinates = _on_grid(rows, [d if d == "size" else f"__{d}" for d in dimensions], GRID_BITS)
    along = placed.withColumn("__curve", hilbert_index([F.col(c) for c in coordinates])).drop(*coordinates, *(f"__{d}" for d in own))
    ranked = _ranked(along, ["__curve", "text_crc32", "doc_id", "__row"])
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")  # the least rank whose shard this is
    return ranked.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(documents: DataFrame, path: str, dimensions: tuple[str, ...] = ("lang", "source"), shards: int = SHARDS) -> DataFrame:
    """Write ``documents`` to a folder per shard, and return what each holds.

    Ids must be unique and not null. Every shard is a folder ``shard=<number>``
    of Parquet files under ``path``, whose rows follow the curve. The result has
    a row per shard: ``shard``, ``rows``, ``bytes``, and the smallest and largest
    value of each dimension and of ``size``, by which a reader chooses shards.
    """
    places = stored(assign_shards(documents, (*dimensions, "size"), shards).select("doc_id", "size", "shard", "slot"), "shard-places")
    placed = documents.drop("size", "shard", "slot").join(places, "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    written = documents.sparkSession.read.parquet(path)
    ends = [pick(d).alias(f"{pick.__name__}_{d}") for d in (*dimensions, "size") for pick in (F.min, F.max)]
    return written.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), *ends)


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, by language, source and size."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return assign_shards(documents).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
