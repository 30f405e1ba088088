"""Main text extraction from web pages by per-host template inference (ExAlg; Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template have matching counts on each page: they share an *occurrence vector*.

1. Each host's frequent tokens are grouped into equivalence classes by occurrence vector. The vector is encoded as sums
   of hashes, which support partial aggregation, so a large host's pages are never collected into a single task.
2. A class is valid if, on nearly all pages, its tokens are consistently ordered and nest within the other classes. The
   valid classes form the template, and the text between their tokens fills its slots.
3. Each page votes for the container holding most of its slot text, discounting repeated records such as comments. The
   winning container's slots are extracted as the article, even on pages where the article is the shorter part.

Ads and notices fill slots just like articles, so boilerplate labels in the markup are also taken into account.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import arrow_schema, to_python_lists, iter_small_batches
from fundloom.llm.corpus import materialize, null_to_empty, workspace
from fundloom.llm.html_tokens import Kind, Tokens, tokenise
from fundloom.llm.page_layout import Layout
from fundloom.operators.joins import join_summary
from fundloom.sources.parquet import stage

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

PARSED_COLUMNS = (
    "roles array<long>, kinds array<tinyint>, chars array<int>, link_chars array<int>, blocks array<string>, "
    "counts array<int>"
)
VALIDATION_COLUMNS = (
    "host string, article long, classes array<struct<class: long, order: long>>"
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for including an equivalence class in a host's template.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of the host's pages, and be valid on at least
    an ``agreement`` fraction of the pages where it occurs. It must also include markup, because the paragraphs of a
    frequently duplicated article share an occurrence vector too.
    """

    min_pages: int = 3
    min_share: float = 0.3
    agreement: float = 0.9


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the main text from each row's ``html``, returning only ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Null or empty HTML produces an empty string. A page is processed without a template if it has no host or its host
    has too few distinct pages to infer one. Duplicate rows are all counted and get the same text.
    """
    with workspace(pages.sparkSession, "page-templates") as staging_dir:
        parsed = materialize(_parse(pages), "parsed-pages")
        pages_with_host = parsed.filter(F.col("host") != "").drop(
            "page_id", "url", "blocks"
        )
        classes = stage(
            _find_equivalence_classes(pages_with_host, rule), f"{staging_dir}/classes"
        )
        validations = stage(
            _validate_classes(
                pages_with_host,
                stage(_group_classes_by_host(classes), f"{staging_dir}/proposed"),
            ),
            f"{staging_dir}/verdicts",
        )
        templates = materialize(
            _build_templates(classes, validations, rule), "page-templates"
        )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_small_batches(batches):
            articles = zip(
                _iter_layouts(batch), batch["article"].to_pylist(), strict=True
            )
            texts = pa.array(
                [layout.main_text(role) for layout, role in articles], pa.string()
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    return parsed.join(templates, "host", "left").mapInArrow(
        extract_batches, f"{_identity_columns(pages)}, text string"
    )


def _parse(pages: DataFrame) -> DataFrame:
    """Parse each page into tokens. ``counts`` holds each role's frequency at its first token and 0 elsewhere."""
    schema = arrow_schema(PARSED_COLUMNS)

    def parse_page(html: str) -> dict:
        tokens = tokenise(html)
        role_counts = Counter(tokens.roles)
        return tokens._asdict() | {
            "counts": [role_counts.pop(role, 0) for role in tokens.roles]
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_small_batches(batches):
            tokens = pa.RecordBatch.from_pylist(
                list(map(parse_page, batch["html"].to_pylist())), schema
            )
            metadata = batch.drop_columns("html")
            yield pa.record_batch(
                metadata.columns + tokens.columns,
                metadata.column_names + tokens.column_names,
            )

    host = F.lower(F.regexp_extract(null_to_empty("url"), HOST_PATTERN, 1)).alias(
        "host"
    )
    input_df = pages.select(
        "page_id",
        "url",
        host,
        F.xxhash64("html").alias("page"),
        null_to_empty("html").alias("html"),
    )
    return input_df.mapInArrow(
        parse_batches,
        f"{_identity_columns(pages)}, host string, page long, {PARSED_COLUMNS}",
    )


def _find_equivalence_classes(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Collect ``roles`` by ``host`` and ``class``. The frequency filter bounds them to a few average pages' tokens."""
    tokens = pages.select(
        "host", "page", F.inline(F.arrays_zip("roles", "kinds", "counts"))
    ).filter(F.col("counts") > 0)
    entry_hash = F.xxhash64("page", "counts")
    vector_hash = F.xxhash64(
        *(
            F.sum(F.shiftright(entry_hash, shift).bitwiseAND(0xFFFFF))
            for shift in (0, 20, 40)
        )
    )
    roles = tokens.groupBy("host", F.col("roles").alias("role")).agg(
        vector_hash.alias("class"),
        F.count("*").alias("pages"),
        F.bool_or(F.col("kinds") != int(Kind.TEXT)).alias("markup"),
    )
    page_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_roles = join_summary(
        roles.filter(F.col("pages") >= rule.min_pages), page_counts, ["host"]
    )
    frequent_roles = frequent_roles.filter(
        F.col("pages") >= rule.min_share * F.col("host_pages")
    )
    classes = frequent_roles.groupBy("host", "class", "pages").agg(
        F.collect_list("role").alias("roles"), F.bool_or("markup").alias("markup")
    )
    return classes.filter("markup").drop("markup")


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    tokens = classes.select("host", "class", F.explode("roles").alias("role"))
    grouped = tokens.groupBy("host").agg(
        F.collect_list(F.struct("role", "class")).alias("all")
    )
    return grouped.select("host", "all.role", "all.class").toDF(
        "host", "template_roles", "template_classes"
    )


def _validate_classes(pages: DataFrame, candidate_templates: DataFrame) -> DataFrame:
    """Return each page's ``article`` vote and a token ``order`` hash per class, which is null for invalid classes."""
    schema = arrow_schema(VALIDATION_COLUMNS)

    def validate_page(host: str, layout: Layout) -> dict:
        order_hashes = [
            (class_id, None if class_id in layout.invalid else hash(tuple(order)))
            for class_id, order in layout.orders.items()
        ]
        return {"host": host, "article": layout.vote(), "classes": order_hashes}

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_small_batches(batches):
            yield pa.RecordBatch.from_pylist(
                list(
                    map(validate_page, batch["host"].to_pylist(), _iter_layouts(batch))
                ),
                schema,
            )

    return (
        pages.drop("counts")
        .join(candidate_templates, "host")
        .mapInArrow(validate_batches, VALIDATION_COLUMNS)
    )


def _build_templates(
    classes: DataFrame, validations: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return the ``article`` role and valid template tokens for each host whose pages agree on an article container."""
    order_counts = (
        validations.select("host", F.inline("classes"))
        .dropna()
        .groupBy("host", "class", "order")
        .count()
    )
    max_counts = order_counts.groupBy("host", "class").agg(
        F.max("count").alias("agreeing")
    )
    valid_classes = classes.join(max_counts, ["host", "class"]).filter(
        F.col("agreeing") >= rule.agreement * F.col("pages")
    )

    votes = validations.groupBy("host", "article").count()
    winner = F.max(F.when(F.col("article").isNotNull(), F.struct("count", "article")))
    vote_results = votes.groupBy("host").agg(
        winner.alias("winner"), F.sum("count").alias("voters")
    )
    has_enough_votes = F.col("winner.count") >= F.greatest(
        F.lit(rule.min_pages), rule.min_share * F.col("voters")
    )
    return (
        vote_results.filter(has_enough_votes)
        .select("host", "winner.article")
        .join(_group_classes_by_host(valid_classes), "host", "left")
    )


def _iter_layouts(batch: pa.RecordBatch) -> Iterator[Layout]:
    pages = map(
        Tokens,
        *(
            to_python_lists(batch[name])
            for name in Tokens._fields
            if name in batch.column_names
        ),
    )
    templates = map(
        dict,
        map(
            zip,
            to_python_lists(batch["template_roles"]),
            to_python_lists(batch["template_classes"]),
        ),
    )
    return map(Layout, pages, templates)


def _identity_columns(pages: DataFrame) -> str:
    return f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string"
