"""Detect the declared or inherited licence of every file in a directory tree.

Passages from each file are compared with templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. A file that declares no licence inherits from the nearest licence file in
its own folder or an ancestor.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    explode,
    greatest,
    length,
    lit,
    max_by,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from gaitkeeper.llm.arrays import split_text_batches
from gaitkeeper.llm.documents import doc_id, text_bytes
from gaitkeeper.llm.license_texts import TEMPLATES
from gaitkeeper.llm.notices import UNRECOGNISED, Match, LicenseMatcher
from gaitkeeper.operators.joins import join_many_to_one
from gaitkeeper.sources.scratch import materialize_result, materialize
from gaitkeeper.tasks import Batches, map_batches

MIN_SIMILARITY = 0.5

_LICENSE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w.-]*|\.lesser)?(\.(txt|md|rst))?$"
)
_NO_MATCH = Match(False, 0.0, UNRECOGNISED, None)
_MATCH = pa.struct(
    zip(Match._fields, (pa.bool_(), pa.float64(), pa.string(), pa.float64()))
)
_FILE_MATCH_SCHEMA = (
    "doc_id long, path string, folder string, is_license_file boolean, "
    "match struct<grants: boolean, evidence: double, license: string, similarity: double>"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `license`, `similarity`, `origin` and `stated_in` for each (doc_id, path, text) row.

    `templates` are (licence, text) pairs. The passages checked are every sentence, line, comment
    block, paragraph and header, plus the full text of a licence file. A header is a run of lines
    that share a trigram with a template, extended to the end of its paragraph or comment block. A
    passage matches its most similar template if the similarity is at least `min_similarity`. A
    sentence also matches below that threshold if it contains nearly all of a template's terms, as
    in a notice listing many copyright holders. A file's matches are ranked by preferring licence
    grants over reservations of rights, then the most matched template text, then the licence name
    that sorts last. An incidental word or two from a template, such as "version 2", does not count
    as a notice. A file's declared licence is independent of all other files.

    `origin` is `header`, `license file` or `inherited`, and `stated_in` is the path of the
    declaring file. All four columns are null if no licence is found. A licence file with no match,
    such as an empty one, is `UNRECOGNISED` and still overrides those in ancestor folders. A file
    with a null path inherits nothing. Duplicate rows each get a result.
    """

    def compute() -> DataFrame:
        file_matches = materialize(
            _match_declared_licenses(
                _extract_scan_inputs(files), LicenseMatcher(templates, min_similarity)
            )
        )
        return _with_inherited_licenses(file_matches)

    return materialize_result(files.sparkSession, compute)


def _extract_scan_inputs(files: DataFrame) -> DataFrame:
    """Select every column the scan needs, so that file contents are read only once."""
    path = col("path").cast("string")
    text = text_bytes()
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    folder = array_join(F.slice(segments, 1, greatest(size(segments) - 1, lit(0))), "/")
    is_license_file = (
        try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE).eqNullSafe(True)
    )
    return files.select(
        doc_id(),
        path.alias("path"),
        folder.alias("folder"),
        is_license_file.alias("is_license_file"),
        text.alias("text"),
    )


def _match_declared_licenses(
    scan_inputs: DataFrame, matcher: LicenseMatcher
) -> DataFrame:
    """Return each file with the best `match` among its own passages, if any."""

    def match_files(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            texts = (
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            )
            matches = [
                matcher.best(text, is_license_file)
                or (_NO_MATCH if is_license_file else None)
                for text, is_license_file in zip(
                    texts, batch["is_license_file"].to_pylist()
                )
            ]
            yield batch.drop_columns("text").append_column(
                "match", pa.array(matches, _MATCH)
            )

    return map_batches(scan_inputs, match_files, _FILE_MATCH_SCHEMA)


def _with_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """Resolve inherited licences, looking up ancestors once per folder rather than per file."""
    declaration = struct("match", "path").alias("statement")
    folder_licenses = file_matches.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = materialize(
        folder_licenses.agg(F.max(declaration).alias("statement"))
    )

    segments = split("folder", "/")
    prefixes = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    folders = materialize(file_matches.select("folder").distinct())
    ancestors = folders.withColumn("ancestor", explode(array_prepend(prefixes, "")))
    nearest_declaration = max_by("statement", length("ancestor")).alias("inherited")
    inherited = (
        join_many_to_one(ancestors, folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(nearest_declaration)
    )

    is_declared = col("match").isNotNull()
    resolved = when(is_declared, declaration).otherwise(col("inherited"))
    origin = when(col("is_license_file"), "license file").when(is_declared, "header")
    return join_many_to_one(
        file_matches, materialize(inherited), "folder", "left"
    ).select(
        "doc_id",
        "path",
        resolved["match"]["license"].alias("license"),
        resolved["match"]["similarity"].alias("similarity"),
        origin.when(resolved.isNotNull(), "inherited").alias("origin"),
        resolved["path"].alias("stated_in"),
    )
