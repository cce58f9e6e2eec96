"""Allow and block lists for web pages, carried over to pages that are the same under another address.

A rule names a host and the start of a path; it fits the host and its subdomains, and the
longest fitting rule decides.  Addresses that redirect to each other, or name each other as
canonical, form connected components.  A page that no rule fits takes its component's
verdict: allowed if a rule allows any of its addresses, else blocked if a rule blocks one,
else allowed.

Everything is DataFrame expressions.  Rules and addresses meet in equality joins on host
suffixes, so lists of any length work and nothing is compared with every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakwork.llm.components import components
from cloakwork.llm.shared import in_shared_folder
from cloakwork.sources.tables import sized_broadcast

#: Host labels that show the same site to other devices or readers.
MIRROR_LABELS = "www|m|mobile|amp"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host and path as one text, without scheme, query and fragment."""
    return F.concat(host_of(url), path_of(url))


def _without_dots(address: Column) -> Column:
    """``address`` with the ``.`` and ``..`` steps of its path taken."""
    steps = F.split(address, "/")  # the first is the host

    def take(done: Column, step: Column) -> Column:
        return F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(
            F.concat(done, F.array(step)))

    taken = F.array_join(F.aggregate(F.slice(steps, 2, F.size(steps)), F.slice(steps, 1, 1), take), "/")
    return F.when(address.rlike(r"/\.\.?(?:/|$)"), F.concat(taken, F.when(address.rlike(r"/\.\.?$"), "/").otherwise(""))).otherwise(address)


def resolved(target: Column, host: Column, path: Column) -> Column:
    """The address that a link to ``target`` leads to from ``host`` and ``path``; empty if it names no host, as ``mailto:`` does."""
    start = F.regexp_extract(target, "^([^?#]*)", 1)
    scheme = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "(?s)^(.*/)", 1))
    return _without_dots(
        F.when(start.rlike(scheme), address_of(F.regexp_replace(start, scheme, "://")))
        .when(start.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(start == "", F.concat(host, path))
        .when(start.startswith("/"), F.concat(host, start))
        .otherwise(F.concat(host, folder, start)))


def _mirror_free(address: Column) -> Column:
    """``address`` without a mirror label and closing slashes; a label that is the site's own name, as in ``m.de``, stays."""
    return F.regexp_replace(F.regexp_replace(_without_dots(address), rf"^(?:{MIRROR_LABELS})\.(?=[^/.]+\.[^/.])", ""), "/+$", "")


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses that pages give for themselves, from ``url`` and ``html``.

    An address is linked with the page's canonical link and with the target of its
    refresh tag, which may be relative to the page or to its base tag.  All of them are
    linked with their mirror-free forms.
    """
    def given(hint: str, tag: str) -> Column:
        """What the first such tag of the page leads to; null without one."""
        found = F.regexp_extract("html", tag, 0)
        target = F.regexp_extract(found, r"""(?i)(?:href\s*=|url\s*=)\s*["']?([^"'\s>]+)""", 1)
        return F.when(F.col("html").rlike(f"(?i){hint}") & (target != ""), target)

    own = pages.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), given("<base", r"(?i)<base\b[^>]*>").alias("base"),
        given("canonical", r"""(?i)<link\b[^>]*?\brel\s*=\s*["']?canonical\b[^>]*>""").alias("canonical"),
        given("refresh", r"""(?i)<meta\b[^>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""").alias("refresh")).where("host != ''")
    own = own.withColumn("base", F.coalesce(resolved(F.col("base"), F.col("host"), F.col("path")), F.lit("")))
    own = own.withColumn("base", F.when(F.col("base") == "", F.concat("host", "path")).otherwise(F.col("base")))
    base = (F.regexp_extract("base", "(?s)^([^/]*)", 1), F.regexp_extract("base", "(?s)^[^/]*(.*)", 1))
    named = own.select(F.concat("host", "path").alias("a"), F.explode(F.array_compact(F.array(
        F.concat("host", "path"), *(resolved(F.col(c), *base) for c in ("canonical", "refresh"))))).alias("b")).where("b != ''").distinct()
    plain = named.select(F.col("b").alias("a"), _mirror_free(F.col("b")).alias("b"))
    return named.union(plain).where("a != b").distinct()


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each ``host, path``: adds ``rule, verdict``; others are left out."""
    suffixes = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))),
                           lambda i: F.concat_ws(".", F.slice(F.split("host", r"\."), i, F.size(F.split("host", r"\.")))))
    listed = rules.select(F.translate("host", _UPPER, _LOWER).alias("suffix"), F.col("path").alias("start"), "verdict").distinct()
    fits = addresses.where("host != ''").withColumn("suffix", F.explode(suffixes)).join(sized_broadcast(listed), "suffix").where(
        F.startswith("path", "start"))
    rule = F.concat("suffix", "start")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), F.col("verdict").alias("verdict")))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id, url, html``): ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``); of equally long rules
    an allowing one wins.  ``links`` (``a, b``: addresses as host and path) defaults to
    what the pages say of themselves.  ``rule`` is null where the component or the default
    decides.  A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    links = alias_links(pages) if links is None else links
    aliases = in_shared_folder(components(links), "aliases")
    places = named.select("host", "path").distinct()
    linked = aliases.select(F.regexp_extract("node", "(?s)^([^/]*)", 1).alias("host"), F.regexp_extract("node", "(?s)^[^/]*(.*)", 1).alias("path"))
    ruled = in_shared_folder(fitting_rules(places.union(linked).distinct(), rules), "ruled")
    groups = aliases.join(ruled.select(F.concat("host", "path").alias("node"), "verdict"), "node").groupBy("component").agg(
        F.max(F.col("verdict") == "allow").alias("allows"))
    inherited = aliases.join(groups, "component").select("node", F.when(F.col("allows"), "allow").otherwise("block").alias("inherited"))
    judged = named.join(ruled, ["host", "path"], "left").withColumn("node", F.concat("host", "path")).join(inherited, "node", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
