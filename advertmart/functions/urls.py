"""Extract site names, build landing paths and resolve relative URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority components of a URL (RFC 3986, section 3).
_SCHEME = r"(?:[A-Za-z][A-Za-z0-9+.-]*:)"
_ORIGIN = rf"{_SCHEME}?+(?://[^/?#]*)?+"


def site_from_url(url: Column) -> Column:
    """Extract the first substring between two dots anywhere in the URL; null if there is none."""
    return F.nullif(F.regexp_extract(url, r"\.([^.]+)\.", 1), F.lit(""))


def landing_path(site: Column, run_date: Column, file_name: Column) -> Column:
    """Build the upload path of a board's file: 'site/year/month/day/name', without zero padding."""
    return F.format_string(
        "%s/%d/%d/%d/%s",
        site,
        F.year(run_date),
        F.month(run_date),
        F.day(run_date),
        file_name,
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` (RFC 3986, 5.2), preserving case and percent-encoding."""

    def base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, rf"\A{pattern}", 0)

    base_has_no_path = base.rlike(rf"\A{_SCHEME}?//[^/?#]*+(?!/)")
    prefix = (
        F.when(link.rlike(rf"\A{_SCHEME}"), "")
        .when(link.startswith("//"), base_prefix(_SCHEME))
        .when(link.startswith("/"), base_prefix(_ORIGIN))
        .when(base_has_no_path, F.concat(base_prefix(_ORIGIN), F.lit("/")))
        .otherwise(base_prefix(f"{_ORIGIN}(?:[^?#]*/)?"))
    )
    return (
        F.when(link.startswith("?"), F.concat(base_prefix("[^?#]*"), link))
        .when(link.rlike(r"\A(?:#|\z)"), F.concat(base_prefix("[^#]*"), link))
        .otherwise(_remove_dot_segments(F.concat(prefix, link)))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*+\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    origin, path, suffix = (
        F.regexp_extract(url, f"(?s)({_ORIGIN})([^?#]*)(.*)", n) for n in (1, 2, 3)
    )
    # A trailing dot segment denotes a directory. Leading ones have no parent, so drop them.
    path = F.regexp_replace(path, r"(?:\A|/)\.\.?\z", "$0/")
    path = F.regexp_replace(path, r"\A(?:\.\.?/)++", "")
    path = F.aggregate(F.split(path, "(?=/)"), F.lit(""), apply_segment)
    return F.when(url.rlike(r"[/:]\."), F.concat(origin, path, suffix)).otherwise(url)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded ``text``. Plus signs are preserved, as in a URL path."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
