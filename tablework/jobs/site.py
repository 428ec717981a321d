"""Model a static site's Markdown articles, their image links and the linked files."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, starmap

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
)

from tablework.functions import markdown, paths
from tablework.functions.encoding import decode_utf8
from tablework.functions.json_text import with_column_evaluated_once
from tablework.operators.ordering import get_first_per_key, with_row_number
from tablework.operators.skew import lookup_join
from tablework.session import arrow_schema, iter_python_rows, iter_text_batches
from tablework.sources.file_tree import read_files
from tablework.staging import stage

# The planner sees only the size of the file listing, so it would underestimate the file contents.
_SORT_MERGE_HINT = "merge"
_PASSAGES_PER_SEARCH = 50_000
_LOCATED_SCHEMA = """
    article_path string, passage string, has_article boolean, link_start int, context string"""


@dataclass(frozen=True)
class Site:
    """A static site backed by a DataFrame of files with ``path``, ``size_bytes`` and ``body``.

    Paths and both folder settings are relative to the site root. ``root`` is the location of the
    files, if they exist on a file system. Disable ``greedy_links`` to parse two images on the same
    line as separate links.
    """

    files: DataFrame
    root: str | None = None
    article_folder: str = "content"
    asset_folders: Sequence[str] = ("static",)
    greedy_links: bool = True

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **settings) -> "Site":
        """Load a site from a directory tree, including hidden and empty files."""
        return cls(read_files(spark, root), root, **settings)

    @classmethod
    def from_inventory(cls, inventory_df: DataFrame, bucket: str, **settings) -> "Site":
        """Load a site from one bucket of an object inventory."""
        fetched_df = inventory_df.filter(col("bucket_name") == bucket).filter(
            "body IS NOT NULL"
        )
        return cls(
            fetched_df.selectExpr("object_key AS path", "size_bytes", "body"),
            **settings,
        )

    @cached_property
    def listing(self) -> DataFrame:
        """The path and size of every file, staged so inventory bodies are scanned only once."""
        return stage(self.files.select("path", "size_bytes"))

    def only(self, paths_df: DataFrame) -> "Site":
        """Filter the site to the paths in single-column ``paths_df``; other files are not read."""
        files_df = self.files.join(
            paths_df.toDF("path").distinct(), "path", "left_semi"
        )
        return replace(self, files=files_df)

    def markdown_files(self) -> DataFrame:
        """Return the article_path and full text of every ``.md`` file in the article folder.

        The extension is case-insensitive and line endings are normalized to LF. The text is null
        if the file is not valid UTF-8.
        """
        path = col("path")
        prefix = f"{self.article_folder.strip('/')}/".removeprefix("/")
        files_df = self.files.filter(
            path.startswith(prefix) & path.rlike(r"\.[mM][dD]\z")
        )
        text = markdown.normalize_line_endings(decode_utf8(col("body")))
        return with_column_evaluated_once(files_df, "text", text).select(
            path.alias("article_path"), "text"
        )

    def articles(self) -> DataFrame:
        """Return the Markdown files that are valid UTF-8."""
        return self.markdown_files().filter("text IS NOT NULL")

    def image_links(self) -> DataFrame:
        """Extract image links as article_path, link_no, line_no, full_match, alt_text and path."""
        links_df = self.articles().select(
            "article_path", posexplode(self._links_in_text())
        )
        return links_df.selectExpr("article_path", "pos + 1 AS link_no", "col.*")

    def coverage(self) -> DataFrame:
        """Count characters, links and missing alt texts per Markdown file; null if not UTF-8."""
        return (
            self.markdown_files()
            .withColumn("found", self._links_in_text())
            .selectExpr(
                "article_path",
                "bigint(length(text)) AS characters",
                "bigint(array_size(found)) AS links",
                "bigint(array_size(filter(found, link -> link.alt_text IS NULL))) AS missing_alt",
            )
        )

    def resolve(self, links_df: DataFrame) -> DataFrame:
        """Resolve each link to its target file, adding ``resolved_path`` and ``found_in``.

        Uses the first match, searching the site ``root``, the ``article``'s folder and then the
        ``assets`` folders. Both columns are null for a broken link.
        """
        bases = [
            ("root", lit("")),
            ("article", paths.parent_folder(col("article_path"))),
        ]
        bases += [("assets", lit(folder)) for folder in self.asset_folders]
        search_paths = array(
            *(
                struct(lit(name).alias("name"), base.alias("base"))
                for name, base in bases
            )
        )
        candidates_df = stage(links_df).select(
            "*", posexplode(search_paths).alias("turn", "place")
        )
        candidates_df = candidates_df.withColumn(
            "tried", paths.normalize(expr("concat(place.base, '/', path)"))
        )
        existing_df = self.listing.selectExpr("path AS tried", "true AS hit")
        joined_df = lookup_join(candidates_df, existing_df, ["tried"]).selectExpr(
            *links_df.columns,
            "turn",
            "IF(hit, tried, NULL) AS resolved_path",
            "IF(hit, place.name, NULL) AS found_in",
        )
        match_order = [isnull("found_in"), "turn"]
        return get_first_per_key(
            joined_df, ["article_path", "link_no"], match_order
        ).drop("turn")

    def unused_images(self) -> DataFrame:
        """Return the image files that no article links to."""
        used_df = self.resolve(self.image_links().drop("full_match", "alt_text"))
        used_df = used_df.selectExpr("resolved_path AS path").distinct()
        images_df = self.listing.filter(
            paths.ends_with_any(col("path"), paths.IMAGE_SUFFIXES)
        )
        return images_df.join(used_df, "path", "left_anti").selectExpr(
            "path AS image_path", "size_bytes"
        )

    def with_text(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the article ``text`` to each row by joining on ``article_path``."""
        return lookup_join(df, self.articles(), ["article_path"], how, _SORT_MERGE_HINT)

    def with_context(
        self, df: DataFrame, passage: Column, reach: int = markdown.CONTEXT_CHARACTERS
    ) -> DataFrame:
        """Add the first position of ``passage`` in each row's article and its surrounding text.

        ``context`` extends up to ``reach`` characters on each side. Both ``link_start`` and
        ``context`` are null if the passage or the article is missing; ``has_article``
        distinguishes the two cases.
        """
        keyed_df = df.withColumn("_passage", passage)
        located_df = self.locate(keyed_df.select("article_path", "_passage"), reach)
        located_df = located_df.withColumnRenamed("passage", "_passage")
        joined_df = lookup_join(
            keyed_df,
            located_df,
            ["article_path", "_passage"],
            strategy=_SORT_MERGE_HINT,
        )
        return joined_df.select(*df.columns, "has_article", "link_start", "context")

    def locate(self, passages_df: DataFrame, reach: int = 0) -> DataFrame:
        """Return has_article, link_start and context for each distinct (article_path, passage).

        Each article is scanned once per block of passages, so the cost grows with the sum of its
        length and link count rather than their product.
        """
        distinct_df = passages_df.toDF("article_path", "passage").dropna().distinct()
        numbered_df = with_row_number(distinct_df, ["article_path"], ["passage"])
        block = expr(f"position DIV {_PASSAGES_PER_SEARCH} AS block")
        blocks_df = numbered_df.groupBy("article_path", block).agg(
            collect_list("passage")
        )
        joined_df = blocks_df.join(
            self.articles().hint(_SORT_MERGE_HINT), "article_path", "left"
        )
        search = partial(_search_batches, reach, arrow_schema(_LOCATED_SCHEMA))
        return joined_df.drop("block").mapInArrow(search, _LOCATED_SCHEMA)

    def with_image(self, df: DataFrame, path_column: str) -> DataFrame:
        """Add the bytes of the file at ``path_column`` as ``image``, or null if it is missing."""
        images_df = self.files.selectExpr(f"path AS {path_column}", "body AS image")
        return lookup_join(df, images_df, [path_column], strategy=_SORT_MERGE_HINT)

    def _links_in_text(self) -> Column:
        return markdown.image_links(col("text"), self.greedy_links)


def _search_batches(
    reach: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def locate_passages(
        path: str, passages: list[str], text: str | None
    ) -> Iterator[tuple]:
        starts = {} if text is None else _first_occurrences(passages, text)
        for passage in passages:
            if (start := starts.get(passage)) is None:
                yield path, passage, text is not None, None, None
            else:
                context = text[max(start - reach, 0) : start + len(passage) + reach]
                yield path, passage, True, start + 1, context

    for batch in batches:
        rows = chain.from_iterable(
            starmap(locate_passages, iter_python_rows(batch.columns))
        )
        yield from iter_text_batches(rows, schema)


def _first_occurrences(passages: list[str], text: str) -> dict[str, int]:
    automaton = ahocorasick.Automaton()
    starts = {"": 0}
    for passage in passages:
        automaton.add_word(passage, passage)
    automaton.make_automaton()
    for end_index, passage in automaton.iter(text) if len(automaton) else ():
        starts.setdefault(passage, end_index + 1 - len(passage))
    return starts
