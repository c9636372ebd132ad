"""License detection by matching digests of canonicalized text. Uses no Python UDFs."""

import json
from functools import reduce
from pathlib import Path

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.columns import (
    document_key,
    let,
    unique_column_name,
    with_lookup_struct,
)
from terrace.operators.joins import balanced_join
from terrace.sources.workspace import materialize

CATALOGUE_FILE = Path(__file__).with_name("known_licenses.yaml")

# The text after this marker only explains how to apply the license, and copies often omit it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Ordered from least to most restrictive.
CATEGORIES = [
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
]

# Equivalent spellings from the SPDX matching guidelines, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a line starting with a copyright symbol or with "copyright" and a year, plus an optional
# "all rights reserved" after it. Wrapped prose about "copyright holders" does not match.
COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}©(\n]*+"
    r"(?:©|copyright *+(?:©|\(c\))|(?:copyright|\(c\))[ :]*+[\[<{]?(?:\d{4}|yyyy|year))"
    r".*+(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)


def known_licenses(spark: SparkSession, file: Path = CATALOGUE_FILE) -> DataFrame:
    """Load the catalogue, with one (`license`, `category`, `text`) row per known text variant."""
    catalogue = yaml.safe_load(file.read_text(encoding="utf-8"))
    rows = []
    for license_id, entry in catalogue["licenses"].items():
        names, bodies = entry.get("names", []), entry.get("texts", [])
        name_variants = [*names, *(f"the {name.removeprefix('a ')}" for name in names)]
        texts = [
            f"SPDX-License-Identifier: {license_id}",
            *(
                notice.format(name=name)
                for notice in catalogue["notices"]
                for name in name_variants
            ),
            *(f"{title}\n{body}" for body in bodies for title in ["", *name_variants]),
        ]
        if "file" in entry:
            full_text = (file.parent / entry["file"]).read_text(encoding="utf-8")
            terms, end_marker, _ = full_text.partition(END_OF_TERMS)
            texts += sorted({terms, terms + end_marker, full_text})
        rows += [
            {"license": license_id, "category": entry["category"], "text": t}
            for t in texts
        ]
    schema = "array<struct<license: string, category: string, text: string>>"
    return spark.tvf.inline(F.from_json(F.lit(json.dumps(rows)), schema))


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add `licenses`, `whole_text_license` and `license_category` by matching against `catalogue`.

    The full text, each paragraph and each line are canonicalized, hashed, and joined on digest to
    the catalogue (see `known_licenses`). Matching ignores case, punctuation, whitespace, comment
    markers, copyright lines and equivalent spellings; any other change of wording prevents a match.

    `licenses` is the sorted list of matches. `whole_text_license` is set when the full text matches
    a license, with ties broken by the lowest id. The category is the most restrictive one matched.
    Unmatched texts, including null and empty ones, get an empty list and nulls.
    """
    normalized = _normalize_license_text(F.col("text"))
    known_digests = catalogue.select(
        _canonical_digest(normalized).alias("digest"), "license", "category"
    )
    known_digests = materialize(known_digests.filter("digest IS NOT NULL").distinct())
    parts = docs.select(
        document_key().alias("key"),
        F.posexplode(let(normalized, _part_digests)).alias("part", "digest"),
    )
    category_rank = F.array_position(F.lit(CATEGORIES), F.col("category"))
    matches = balanced_join(parts, known_digests, "digest")
    doc_licenses = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.min(F.when(F.col("part") == 0, F.col("license"))).alias("whole"),
        F.max_by("category", F.struct(category_rank, "category")).alias("category"),
    )
    lookup_col = unique_column_name(docs, "_found")
    output_cols = {
        "licenses": F.coalesce(F.col(lookup_col)["licenses"], F.array()),
        "whole_text_license": F.col(lookup_col)["whole"],
        "license_category": F.col(lookup_col)["category"],
    }
    return (
        with_lookup_struct(docs, document_key(), doc_licenses, lookup_col)
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def _normalize_license_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits and newlines."""
    without_copyright = F.regexp_replace(F.lower(text), COPYRIGHT_LINE_PATTERN, "")
    ampersands_expanded = F.replace(without_copyright, F.lit("&"), F.lit("and"))
    return F.regexp_replace(ampersands_expanded, r"[^\p{L}\p{N}\n]+", "")


def _canonical_digest(squeezed: Column) -> Column:
    """Return the SHA-256 of a normalized text's canonical form, or null if that form is empty."""
    canonical = reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)),
        {"\n": "", **EQUIVALENT_SPELLINGS}.items(),
        squeezed,
    )
    return let(canonical, lambda text: F.when(text != "", F.unhex(F.sha2(text, 256))))


def _part_digests(squeezed: Column) -> Column:
    """Return the digest of the full text, then of each other distinct paragraph and line."""
    parts = F.concat(
        F.array(squeezed), F.split(squeezed, "\n\n"), F.split(squeezed, "\n")
    )
    return F.transform(F.array_distinct(parts), lambda part: _canonical_digest(part))
