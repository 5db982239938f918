"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A page is a sequence of tokens: tags and text blocks, each distinguished by its path. Tokens that
occur equally often on every page of a host share an *occurrence vector* and form an equivalence
class. A frequent class is valid if its tokens have a consistent order and it nests within one gap of
the enclosing classes. The valid classes form the template, and its slots are the variable content
between them.

The article is the part of the template whose slots hold most of the host's prose, together with the
headline that varies with it. Slots outside that part are dropped, as is static template text unless
it labels a slot. If a host has too few pages to infer a template, each page is treated as all slots
and scored on its own text lengths. Markup only provides optional *hints*: an ``article`` element is
preferred when scores are close, and elements clearly named as menus, ads or comments are dropped.

An occurrence vector is represented as a sum of page hashes, so every step is a sum with partial
aggregation before its shuffle. A host's pages are never collected into one task, and a template is
at most about ten pages long.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)

from trigraph.llm._article import find_boilerplate, extract_article_text
from trigraph.llm._documents import unique_column_name
from trigraph.llm._markup import CLOSES, OPENS, ROOT_TOKEN, Page
from trigraph.llm._texts import VALID_UTF8_TEXT_EXPR, iter_text_chunks
from trigraph.llm.urls import url_host
from trigraph.plans.scratch import materialize, scratch_scope
from trigraph.plans.skew import LookupTable

# A class is valid if at least this fraction of the pages containing it agree on its token order and parent.
_MIN_AGREEMENT = 0.9


def infer_templates(
    pages: DataFrame, min_pages: int = 5, min_share: float = 0.1, hints: bool = True
) -> DataFrame:
    """Infer a template for each host in ``url, html``, with one row per token of a valid class.

    A class must occur on at least ``min_pages`` distinct pages and ``min_share`` of its host's pages.
    Returns the ``host``, the ``class``, its ``parent`` (the token of the enclosing class after which it
    nests), the ``token`` and its ``rank`` in the class, the number of ``pages``, and ``slot_chars`` (for
    an opening tag, the mean length of the prose in its slots). Pages without a host count as one host.
    """
    with scratch_scope() as scope:
        sequences = materialize(
            _tokenize_pages(pages, hints).dropDuplicates(["host", "page"])
        ).rows
        classes = materialize(
            _find_frequent_classes(sequences, min_pages, min_share)
        ).rows
        joined = _join_host_entries(
            sequences,
            col("host"),
            "classes",
            classes,
            struct("token", "class", "support"),
        )
        key_schema = "host string, class bigint, support bigint, layout bigint, parent bigint, rank bigint, token bigint"
        votes = joined.drop("page").mapInArrow(
            _count_layout_votes, f"{key_schema}, pages bigint, slot_chars bigint"
        )
        vote_totals = (
            votes.groupBy(*votes.columns[:-2])
            .agg(F.sum("pages"), F.sum("slot_chars"))
            .toDF(*votes.columns)
        )
        valid = vote_totals.filter(
            col("pages") >= _MIN_AGREEMENT * col("support")
        ).drop("support", "layout")
        scope.keep(
            templates := materialize(
                valid.withColumn("slot_chars", col("slot_chars") / col("pages"))
            )
        )
    return templates.rows


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, hints: bool = True
) -> DataFrame:
    """Add each page's article as a ``text`` column, inferring ``templates`` from ``pages`` if not given.

    Character references are decoded, whitespace within a block collapses to one space, and blocks are
    joined with newlines. The text is empty if ``html`` is null or empty, or the page has no article.
    All rows and columns are preserved, including duplicates, but an existing ``text`` is overwritten.
    A very long page is not split and uses tens of bytes of memory per input byte. Empty input gives
    an empty result.
    """

    def extract_texts(html_batch: pa.Array, template_batch: pa.Array) -> pa.Array:
        texts = []
        for html, template in zip(html_batch, template_batch):
            tokens, slot_chars = _unzip_structs(template, 2)
            texts.append(
                extract_article_text(
                    Page(html.as_py(), hints), dict(zip(tokens, slot_chars))
                )
            )
        return pa.array(texts, pa.string())

    templates = infer_templates(pages, hints=hints) if templates is None else templates
    template_col = unique_column_name(pages, "template")
    joined = _join_host_entries(
        pages, url_host("url"), template_col, templates, struct("token", "slot_chars")
    )
    return joined.withColumn(
        "text",
        arrow_udf(extract_texts, "string")(make_valid_utf8("html"), template_col),
    ).drop(template_col)


def _tokenize_pages(pages: DataFrame, hints: bool) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens, sizes = zip(
                *(
                    _get_token_sequence(Page(html, hints))
                    for html in chunk["text"].to_pylist()
                )
            )
            columns = {
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "sizes": pa.array(sizes, pa.list_(pa.int32())),
            }
            yield pa.record_batch(
                {"host": chunk["host"], "page": chunk["page"]} | columns
            )

    html_df = pages.select(
        url_host("url").alias("host"),
        xxhash64("html").alias("page"),
        col("html").alias("text"),
    )
    html_df = html_df.selectExpr(
        "make_valid_utf8(host) AS host", "page", VALID_UTF8_TEXT_EXPR
    )
    return html_df.mapInArrow(
        tokenize, "host string, page bigint, tokens array<bigint>, sizes array<int>"
    )


def _get_token_sequence(page: Page) -> tuple[list[int], list[int]]:
    """Return a page's tokens and their sizes, with the size of boilerplate text set to zero."""
    boilerplate = find_boilerplate(page)
    blocks = iter(page.blocks)
    return page.tokens, [
        0 if size >= 0 and next(blocks).element in boilerplate else size
        for size in page.sizes
    ]


def _find_frequent_classes(
    sequences: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each frequent ``token`` that shares its occurrence vector with a tag, with ``class`` and ``support``."""

    def count_page_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page_indices = batch["tokens"].value_parent_indices()
            flat = pa.table(
                {
                    "page": page_indices,
                    "token": batch["tokens"].flatten(),
                    "size": batch["sizes"].flatten(),
                }
            )
            grouped = flat.group_by(["page", "token"], use_threads=False).aggregate(
                [("size", "min"), ("size", "count")]
            )
            columns = [
                *batch.select(["host", "page"])
                .take(grouped["page"].combine_chunks())
                .columns
            ]
            columns += [
                grouped[name].combine_chunks()
                for name in ("token", "size_min", "size_count")
            ]
            yield pa.record_batch(
                columns, names=["host", "page", "token", "size", "times"]
            )

    token_counts = sequences.mapInArrow(
        count_page_tokens,
        "host string, page bigint, token bigint, size int, times bigint",
    )
    # Fingerprint each vector with two sums of 20-bit page hashes, which can't overflow below 10^12 occurrences.
    hash_sums = [
        F.sum(col("times") * shiftright("page", shift).bitwiseAND(0xFFFFF))
        for shift in (0, 20)
    ]
    vectors = token_counts.groupBy("host", "token").agg(
        F.count("*").alias("support"),
        xxhash64(F.count("*"), F.sum("times"), *hash_sums).alias("class"),
        (F.min("size") < 0).alias("is_tag"),
    )
    vectors = materialize(vectors.filter(col("support") >= min_pages)).rows
    page_counts = vectors.filter(col("token") == ROOT_TOKEN).selectExpr(
        "host", "support AS pages"
    )
    host_lookup = LookupTable(page_counts, ["host"], load="pages")
    frequent = host_lookup.join(vectors).filter(
        col("support") >= min_share * col("pages")
    )
    # Text-only classes come from duplicates of one article and are not part of a template.
    tag_classes = frequent.filter("is_tag").select("host", "class")
    return frequent.join(tag_classes, ["host", "class"], "semi").drop("is_tag")


def _join_host_entries(
    df: DataFrame, host: Column, output_col: str, entries: DataFrame, entry: Column
) -> DataFrame:
    """Collect the ``entry`` values of ``entries`` per host and left join them to ``df`` as ``output_col``."""
    join_key = unique_column_name(df, "template_host")
    host_entries = entries.groupBy(col("host").alias(join_key)).agg(
        collect_list(entry).alias(output_col)
    )
    lookup = LookupTable(
        host_entries, [join_key], entries=coalesce(F.sum(F.size(output_col)), lit(0))
    )
    # Broadcast size depends on the total number of entries, so apply the limit to that instead of the row count.
    lookup = lookup.view(lambda x: x, size=lookup.stored.metrics["entries"])
    return lookup.join(df.withColumn(join_key, host), how="left").drop(join_key)


def _unzip_structs(entries: pa.ListScalar, num_fields: int) -> list[list]:
    """Convert a list of structs to one list per field. Null input gives empty lists."""
    return (
        [field.to_numpy().tolist() for field in entries.values.flatten()]
        if entries.is_valid
        else [[]] * num_fields
    )


def _count_layout_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages with each token order and parent of a class, and sum the prose length inside its tags."""
    for batch in batches:
        page_counts, slot_chars = Counter(), defaultdict(Counter)
        rows = zip(
            batch["host"].to_pylist(), batch["tokens"], batch["sizes"], batch["classes"]
        )
        for host, tokens, sizes, classes in rows:
            class_tokens, class_ids, supports = _unzip_structs(classes, 3)
            class_by_token = dict(zip(class_tokens, zip(class_ids, supports)))
            tokens = tokens.values.to_numpy().tolist()
            sizes = sizes.values.to_numpy().tolist()
            nested = list(_find_nested_classes(tokens, class_by_token))
            content_lengths = _content_length_by_tag(
                tokens, sizes, {token for _, _, order in nested for token in order}
            )
            for class_key, parent, order in nested:
                page_counts[layout := (host, *class_key, parent, order)] += 1
                slot_chars[layout].update(
                    {
                        token: content_lengths[token]
                        for token in order
                        if content_lengths[token]
                    }
                )
        votes = [
            (
                *layout[:3],
                hash(layout[4]),
                layout[3],
                rank,
                token,
                count,
                slot_chars[layout][token],
            )
            for layout, count in page_counts.items()
            for rank, token in enumerate(layout[4])
        ]
        if votes:
            hosts, *int_columns = zip(*votes)
            names = [
                "host",
                "class",
                "support",
                "layout",
                "parent",
                "rank",
                "token",
                "pages",
                "slot_chars",
            ]
            yield pa.record_batch(
                [
                    pa.array(hosts),
                    *(pa.array(values, pa.int64()) for values in int_columns),
                ],
                names=names,
            )


def _find_nested_classes(
    tokens: Sequence[int], class_by_token: Mapping[int, tuple[int, int]]
) -> Iterator[tuple[tuple[int, int], int | None, tuple[int, ...]]]:
    """Yield the classes that are ordered and properly nested on a page, each with its parent token and token order.

    Classes are processed by descending support, so if two interleave, the less frequent one is invalid.
    """
    positions_by_class = defaultdict(list)
    for position, token in enumerate(tokens):
        if token in class_by_token:
            positions_by_class[class_by_token[token]].append(position)
    parents = [None] * len(tokens)
    for class_key, positions in sorted(
        positions_by_class.items(), key=lambda item: -item[0][1]
    ):
        sequence = tuple(tokens[position] for position in positions)
        order = tuple(dict.fromkeys(sequence))
        parent, *other_parents = {parents[position] for position in positions}
        if other_parents or sequence != order * (len(sequence) // len(order)):
            continue
        yield class_key, parent, order
        for position, next_position in pairwise(positions):
            if tokens[position] != order[-1]:
                parents[position:next_position] = [tokens[position]] * (
                    next_position - position
                )


def _content_length_by_tag(
    tokens: Sequence[int], sizes: Sequence[int], template_tokens: set[int]
) -> Counter:
    """Return the total length of the text inside each opening tag, excluding ``template_tokens``."""
    lengths, stack, total = Counter(), [], 0
    for token, size in zip(tokens, sizes):
        if size == OPENS:
            stack.append(total)
        elif size == CLOSES:
            lengths[~token] += total - stack.pop()
        elif token not in template_tokens:
            total += size
    return lengths
