"""Entity resolution for company names."""

import json
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.functions.text import words
from advertmart.operators.joins import join_null_safe, union_by_name
from advertmart.scratch import materialize

# Legal-form suffixes, which do not help identify a company.
LEGAL_FORMS = (
    "ag bv cic co company corp corporation gmbh inc incorporated limited "
    "llc llp lp ltd nv plc pty sa"
).split()

# Common abbreviations in company names and their expansions.
ABBREVIATIONS = {
    "assoc": "associates",
    "bros": "brothers",
    "dept": "department",
    "grp": "group",
    "hldgs": "holdings",
    "intl": "international",
    "mfg": "manufacturing",
    "mgmt": "management",
    "natl": "national",
    "ptnrs": "partners",
    "svcs": "services",
    "univ": "university",
}

# Maps accented lowercase Latin letters to the ASCII base letter of their NFD decomposition.
_UNACCENTED = {
    letter: base
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def company_key(
    name: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Normalise a company name to a match key that ignores case, accents, punctuation,
    abbreviations, a leading 'The' and legal suffixes. A name with no words is returned as is.
    """
    cleaned = F.translate(
        F.lower(name), "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    cleaned = F.regexp_replace(cleaned, r"(?<=[a-z])\p{M}+|['’]|(?<=\b[a-z])\.", "")
    cleaned = F.regexp_replace(cleaned, r"&|\s\+\s", " and ")
    expansions = F.from_json(F.lit(json.dumps(abbreviations)), "map<string, string>")
    expanded_words = F.transform(
        words(cleaned), lambda word: F.coalesce(expansions[word], word)
    )
    affix_pattern = rf"\Athe |(?:(?: and)? (?:{'|'.join(LEGAL_FORMS)})\b)++\z"
    key = F.regexp_replace(F.array_join(expanded_words, " "), affix_pattern, "")
    return F.coalesce(F.nullif(key, F.lit("")), name)


def resolve_companies(
    postings: DataFrame, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> DataFrame:
    """Map each ``company_name`` to its ``company_key`` and ``canonical_name``, the most frequent
    spelling. ``sightings`` is the row count of that exact ``company_name``."""
    spellings = (
        postings.filter("company_name IS NOT NULL")
        .groupBy("company_name")
        .agg(F.count("*").alias("sightings"))
        .withColumn("company_key", company_key(F.col("company_name"), abbreviations))
    )
    name = F.col("company_name")
    sort_key = F.struct(
        -F.col("sightings"), F.length(name), name == F.upper(name), name
    )
    companies = spellings.groupBy("company_key").agg(
        F.min_by(name, sort_key).alias("canonical_name"),
        F.count("*").alias("spellings"),
    )
    return join_null_safe(spellings, companies, ["company_key"]).select(
        "company_name", "company_key", "canonical_name", "spellings", "sightings"
    )


def match_directory(
    entries: DataFrame, postings: DataFrame, abbreviations: Mapping[str, str]
) -> DataFrame:
    """Enrich directory entries with their company and its ``entries`` and ``sightings`` counts.

    An entry with a null name gets a null company and counts of 0.
    """
    resolved_names = materialize(resolve_companies(entries, abbreviations))
    sighting_counts = postings.groupBy("company_name").agg(
        F.count("*").alias("sightings")
    )
    counts = [
        resolved_names.selectExpr("company_key", "sightings AS entries"),
        sighting_counts.withColumn(
            "company_key", company_key(F.col("company_name"), abbreviations)
        ),
    ]
    sums = (F.sum(name).alias(name) for name in ("entries", "sightings"))
    companies = union_by_name(counts).groupBy("company_key").agg(*sums)
    spellings = join_null_safe(
        resolved_names.drop("spellings", "sightings"), companies, ["company_key"]
    )
    matched = join_null_safe(entries, spellings, ["company_name"], "left")
    return matched.fillna(0, ["entries", "sightings"])
