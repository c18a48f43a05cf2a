"""Extract the main text of web pages by inducing a wrapper for each host.

A host's different shapes are merged into one wrapper, and then aligned to it in cohorts. What its
pages show at each node of the wrapper is summed over the whole host and joined back, so that
``templates`` tells template from content by the same counts on every page.
"""

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hindscore.llm import dom, templates
from hindscore.llm.shards import (
    SHARD_BYTES,
    limit_arrow_batch_size,
    named,
    with_computed_columns,
)
from hindscore.llm.templates import (
    MIN_TEMPLATE_PAGES,
    MIN_TEMPLATE_SHARE,
    Layout,
    BlockSummary,
    SlotStats,
)
from hindscore.llm.urls import url_host
from hindscore.session import materialize

# Pages of different shapes are aligned to their host's wrapper in cohorts of about this many.
COHORT_PAGES = 100

_LINE_STRUCT_FORMAT = "<iiqii"
_LAYOUT = ["host", "layout"]
_SLOT = ["host", "slot"]


def _compress_json(value: object) -> bytes:
    return zstandard.compress(json.dumps(value, ensure_ascii=False).encode(), level=1)


def _shape(packed: bytes) -> dom.Shape:
    return tuple(map(tuple, json.loads(zstandard.decompress(packed))))


def _unpack_lines(packed: bytes) -> list[BlockSummary]:
    return list(
        map(BlockSummary._make, struct.iter_unpack(_LINE_STRUCT_FORMAT, packed))
    )


@lru_cache(maxsize=8)
def _encode_shape(shape: dom.Shape) -> tuple[Layout, bytes]:
    return Layout(shape), _compress_json(shape)


@lru_cache(maxsize=8)
def _decode_shape(
    packed: bytes, counts: str | None
) -> tuple[dom.Shape, Layout, dict[int, SlotStats]]:
    """A packed shape, its layout, and the host's counts for its nodes."""
    shape, slots = _shape(packed), {}
    for node, sums in _parse_node_map(counts).items():
        slots[node] = SlotStats(
            **sums
            | {"texts": {int(text): n for text, n in sums.get("texts", {}).items()}}
        )
    return shape, Layout(shape), slots


def _parse_node_map(values: str | None) -> dict:
    return {int(node): value for node, value in json.loads(values or "{}").items()}


def _map_partitions(
    rows: DataFrame, schema: str, work: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Pass each partition's rows through ``work``, and send on what it yields in batches of bounded size."""
    result = StructType.fromDDL(schema)
    fields = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in work(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            held.append(row)
            size += 128 + sum(
                len(value) for value in row if isinstance(value, (bytes, list))
            )
            if size >= SHARD_BYTES:
                yield pa.record_batch(list(zip(*held)), schema=fields)
                held, size = [], 0
        if held:
            yield pa.record_batch(list(zip(*held)), schema=fields)

    return limit_arrow_batch_size(rows).mapInArrow(run, result)


def _parse_outlines(sources: pa.Array) -> dict:
    rows = []
    for page in map(dom.parse, sources.to_pylist()):
        layout, shape = _encode_shape(page.shape)
        lines = templates.summarise_blocks(page, layout)
        packed = b"".join(struct.pack(_LINE_STRUCT_FORMAT, *line) for line in lines)
        rows.append(
            (layout.key, shape, packed, *templates.deduplication_key(lines, layout))
        )
    return dict(zip(("layout", "shape", "lines", "content", "rank"), zip(*rows)))


def _parse_and_pack_blocks(sources: pa.Array) -> dict:
    rows = [
        (templates.digest(page.shape), _compress_json(page.blocks))
        for page in map(dom.parse, sources.to_pylist())
    ]
    return dict(zip(("layout", "blocks"), zip(*rows)))


def _induce_wrappers(shapes: DataFrame) -> DataFrame:
    """One ``shape`` for each host, which holds all of its shapes, merged in the order of their ``layout``."""

    def merge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, members in groupby(rows, key=itemgetter(0)):
            yield host, _compress_json(
                templates.merged(_shape(shape) for _, shape in members)
            )

    ordered = shapes.repartition("host").sortWithinPartitions(
        "host", F.asc_nulls_first("layout")
    )
    return _map_partitions(
        ordered.select("host", "shape"), "host long, shape binary", merge
    )


def _align_to_wrappers(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Give each shape the ``slots`` of its nodes in its host's wrapper, or null if that does not hold all of it."""

    def align(cohorts: Iterator[tuple]) -> Iterator[tuple]:
        for host, members, wrapper in cohorts:
            found = templates.align_shapes(
                _shape(wrapper), (_shape(member["shape"]) for member in members)
            )
            for member, slots in zip(members, found):
                yield host, member["layout"], member["shape"], slots

    cohorts = shapes.groupBy("host", "cohort").agg(
        F.collect_list(F.struct("layout", "shape")).alias("members")
    )
    spread = (
        cohorts.join(wrappers, "host")
        .repartition("cohort", "host")
        .select("host", "members", "shape")
    )
    return _map_partitions(
        spread, "host long, layout long, shape binary, slots array<int>", align
    )


def _build_layouts(outlines: DataFrame, cohort_pages: int) -> DataFrame:
    """Each different shape of a host, with the ``slots`` of its nodes in the host's one wrapper.

    Merging is one task's work, but a shape that the wrapper already holds adds nothing to it. So the
    first shapes make a draft, the cohorts try all others on it, and only those that do not fit are
    merged in after it. That gives the same wrapper as merging every shape.
    """
    shapes = outlines.select(*_LAYOUT, "shape").distinct()
    n_cohorts = F.ceil(F.col("count") / cohort_pages)
    shapes = shapes.join(shapes.groupBy("host").count(), "host").withColumn(
        "cohort", F.pmod("layout", n_cohorts)
    )
    is_early = F.col("layout") / 2.0**64 + 0.5 <= 1 / F.sqrt(n_cohorts)
    drafts = materialize(_induce_wrappers(shapes.where(is_early)))
    fitting = _align_to_wrappers(shapes.where(~is_early), drafts).where(
        F.col("slots").isNotNull()
    )
    misfits = shapes.where(~is_early).join(fitting.select(*_LAYOUT), _LAYOUT, "anti")
    return _align_to_wrappers(
        shapes, _induce_wrappers(drafts.unionByName(misfits, allowMissingColumns=True))
    )


def _aggregate_slot_counts(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The ``counts`` of each slot over all different articles of its host, with the fields of a ``Slot``."""

    def tally(pages: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (host, *row)
            for host, lines, slots in pages
            for row in templates.emit_slot_counts(_unpack_lines(lines), slots)
        )

    firsts = outlines.groupBy("host", "content").agg(
        F.min_by(F.struct("layout", "lines"), "rank").alias("page")
    )
    pages = (
        firsts.select("host", "page.*")
        .join(layouts, _LAYOUT)
        .select("host", "lines", "slots")
    )
    tallies = _map_partitions(
        pages,
        "host long, slot int, text long, n_pages int, chars int, link_chars int",
        tally,
    )
    sums = [F.sum(name).alias(name) for name in ("n_pages", "chars", "link_chars")]
    texts = materialize(
        tallies.groupBy(*_SLOT, "text").agg(F.count("*").alias("count"), *sums)
    )
    slots = texts.groupBy(*_SLOT).agg(*sums)
    recurring = (
        texts.where(F.col("count") >= MIN_TEMPLATE_PAGES)
        .select(*_SLOT, "text", "count")
        .join(slots, _SLOT)
    )
    # Most pages of the slot have each of these texts, so there are about as few of them as one page holds.
    frequent = recurring.where(
        F.col("count") >= MIN_TEMPLATE_SHARE * F.col("n_pages")
    ).groupBy(*_SLOT)
    constants = frequent.agg(
        F.map_from_entries(F.collect_list(F.struct("text", "count"))).alias("texts")
    )
    return slots.join(constants, _SLOT, "left").select(
        *_SLOT, F.struct(*SlotStats._fields).alias("counts")
    )


def _average_slot_prose(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The mean ``prose`` of each slot over all its instances on the host."""

    def credit(pages: Iterator[tuple]) -> Iterator[tuple]:
        for host, lines, shape, slots, counts in pages:
            _, layout, counts = _decode_shape(shape, counts)
            body = templates.filter_template_blocks(
                _unpack_lines(lines), layout, counts
            )
            for node, amount in templates.prose_scores(body, layout).items():
                yield host, slots[node], amount

    pages = (
        outlines.drop("shape")
        .join(layouts, _LAYOUT)
        .select("host", "lines", "shape", "slots", "counts")
    )
    credited = _map_partitions(pages, "host long, slot int, prose double", credit)
    return credited.groupBy(*_SLOT).agg(F.avg("prose").alias("prose"))


def _with_node_map(layouts: DataFrame, slots: DataFrame, name: str) -> DataFrame:
    """Give each layout the column ``name`` of its slots, as a JSON object by node."""
    nodes = layouts.select(*_LAYOUT, F.posexplode("slots").alias("node", "slot")).join(
        slots, _SLOT
    )
    values = F.to_json(
        F.map_from_entries(F.collect_list(F.struct("node", name)))
    ).alias(name)
    return layouts.join(nodes.groupBy(*_LAYOUT).agg(values), _LAYOUT, "left")


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read each page by the sums of its host, holding one shard of texts at a time."""

    def text(
        blocks: bytes, shape: bytes | None, counts: str | None, prose: str | None
    ) -> str:
        if shape is None:
            raise ValueError(
                "the pages changed between their two readings; store them first"
            )
        shape, layout, slots = _decode_shape(shape, counts)
        page = dom.Page(
            shape, list(map(dom.Block._make, json.loads(zstandard.decompress(blocks))))
        )
        body = templates.filter_template_blocks(
            templates.summarise_blocks(page, layout), layout, slots
        )
        return templates.article(page, body, layout, _parse_node_map(prose))

    for batch in batches:
        texts, size = [], 0
        for end, row in enumerate(
            batch.select(["blocks", "shape", "counts", "prose"]).to_pylist(), 1
        ):
            texts.append(text(**row))
            size += len(texts[-1])
            if size >= SHARD_BYTES or end == len(batch):
                yield pa.record_batch(
                    {"page": batch["page"][end - len(texts) : end], "text": texts}
                )
                texts, size = [], 0


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = COHORT_PAGES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Give each row its id, its URL, and the article's ``text``: its blocks in order, joined by spaces.

    Every page is parsed twice, whole: first for the shapes and digests that are summed by host, which
    are stored in the shared folder, and then for its text. A hot host spreads over many tasks, and gets
    the texts that ``templates.main_texts`` gives for all its pages at once, whatever ``cohort_pages`` is.

    Null or empty HTML, or a page of nothing but furniture, gives an empty text. Pages with a null URL
    form a host of their own, and a lone page is judged by its markup and prose alone. Rows with a null
    or repeated id each get their row. Other columns are ignored, and no rows give none.
    """
    page = F.struct(named(id_col).alias("id"), named(url_col).alias("url")).alias(
        "page"
    )
    rows = pages.select(
        page,
        F.xxhash64(url_host(named(url_col))).alias("host"),
        named(html_col).alias("html"),
    )
    outline = "layout long, shape binary, lines binary, content long, rank long"
    outlines = materialize(
        with_computed_columns(rows.drop("page"), ["html"], outline, _parse_outlines)
    )
    layouts = materialize(_build_layouts(outlines, cohort_pages))
    layouts = materialize(
        _with_node_map(layouts, _aggregate_slot_counts(outlines, layouts), "counts")
    )
    layouts = materialize(
        _with_node_map(layouts, _average_slot_prose(outlines, layouts), "prose").drop(
            "slots"
        )
    )
    parsed = with_computed_columns(
        rows, ["html"], "layout long, blocks binary", _parse_and_pack_blocks
    ).join(layouts, _LAYOUT, "left")
    texts = parsed.mapInArrow(
        _extract_text_batches,
        parsed.select("page", F.lit(None).cast("string").alias("text")).schema,
    )
    return texts.select("page.id", "page.url", "text").toDF(id_col, url_col, "text")
