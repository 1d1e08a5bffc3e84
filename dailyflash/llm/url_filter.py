"""Judge urls by host rules and by a weighted vocabulary of unwanted terms.

A rule for the url's host and path decides first. All other urls are searched for
the vocabulary with one Aho-Corasick automaton: a single strict term rejects a
url, and so do soft terms once the weights of the distinct ones found add up to
the limit. Terms count only where they stand as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# One of these is enough to reject a url.
STRICT_TERMS = (
    # Pornography, in English, German, French and Spanish.
    "porn", "porno", "porns", "pornos", "pornhub", "pornstar", "pornstars", "freeporn", "xxx", "hentai", "camgirl", "camgirls", "sexcam", "sexcams",
    "sexchat", "sextube", "sexshop", "milf", "milfs", "gangbang", "blowjob", "cumshot", "creampie", "upskirt", "escortgirls", "callgirls",
    "pornofilme", "sexfilme", "gratisporno", "sexkontakte", "hobbyhuren", "fickfilme", "pornographie", "plancul", "filmx", "pornogratis", "videosporno", "peliculasporno",
    # Gambling.
    "onlinecasino", "onlinecasinos", "online-casino", "online-casinos", "casino-bonus", "casinobonus", "slot-machines", "freespins", "free-spins", "sportwetten-bonus",
    "casino-en-ligne", "casino-en-linea", "casinos-online", "spielautomaten-kostenlos", "tragamonedas-gratis",
    # Medicines and loans as spam offers them.
    "viagra", "cialis", "levitra", "kamagra", "sildenafil-kaufen", "payday-loan", "payday-loans", "paydayloan", "paydayloans",
    # Pirated software and media.
    "warez", "keygen", "keygens", "crackz", "serialz", "nulled", "torrentz", "thepiratebay",
)
# These reject a url when the weights of the distinct ones in it reach SOFT_LIMIT. By weight: terms that say much, something, or little by themselves.
WEIGHTED_TERMS = {
    1.5: """
        sex nude nudes escort escorts erotic erotica fetish bdsm striptease stripper strippers casino casinos
        erotik nackt huren bordell spielbank
        sexe nue nues erotique libertin
        sexo desnuda desnudas erotico erotica-gratis putas
    """,
    1.0: """
        sexy adult naked dating hookup hookups lingerie swinger swingers topless voyeur webcams
        poker slots slot betting bet bets jackpot roulette blackjack baccarat bookmaker bookmakers gambling sportsbook lottery
        torrent torrents crack cracked pills steroids replica replicas counterfeit botox
        partnersuche seitensprung freizeitkontakte spielautomaten sportwetten wetten lotto potenzmittel raubkopie
        rencontre rencontres coquine coquines paris-sportifs loterie contrefacon machines-a-sous
        citas contactos apuestas tragamonedas tragaperras ruleta loteria pastillas replicas-baratas
    """,
    0.5: """
        webcam hot girls girl babes singles single cam live uncensored amateur mature
        bonus spins win winner deposit odds vip
        serial patch activator unlocked apk-mod download full-version
        pharmacy pill weight-loss cheap free discount loan loans credit cash fast-cash prescription
        kostenlos gratis heiss frauen billig kredit apotheke gewinn rezeptfrei
        gratuit gratuits chaud chaudes femmes pas-cher pharmacie sans-ordonnance gagner
        caliente calientes chicas mujeres barato baratos farmacia sin-receta prestamo ganar
    """,
}
SOFT_TERMS = {term: weight for weight, terms in WEIGHTED_TERMS.items() for term in terms.split()}
SOFT_LIMIT = 2.0


def host_and_path(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null and for text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: F.Column, path: F.Column, rules: Sequence[Rule], field: str) -> F.Column:
    """``field`` of the longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, getattr(rule, field)).otherwise(found)
    return found


def vocabulary_verdict(strict: Sequence[str] = STRICT_TERMS, soft: dict[str, float] = SOFT_TERMS, limit: float = SOFT_LIMIT):
    """A column function that gives ``block`` or ``allow`` for a url by the terms found in it."""

    @F.pandas_udf("string")
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, weight in [*soft.items(), *((term, limit) for term in strict)]:
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()

        def judge(url: str | None) -> str:
            url, found = (url or "").lower(), {}
            for end, (term, weight) in automaton.iter(url):
                around = url[max(0, end - len(term)):end - len(term) + 1] + url[end + 1:end + 2]
                if not any(c.isalnum() for c in around):
                    found[term] = weight
            return "block" if sum(found.values()) >= limit else "allow"

        for urls in batches:
            yield urls.map(judge)

    return verdict


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of the url of every row of ``pages``.

    Takes columns ``page_id`` and ``url``; others are ignored. A null url, or one
    without ``://``, has an empty host and path: no rule fits it and its text alone
    decides. Repeated rows are judged alike; without rows the result is empty.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", "url", host.alias("host"), path.alias("path"))
    by_rule = longest_rule(F.col("host"), F.col("path"), rules, "verdict")
    return parts.select(
        "page_id", "host", "path",
        longest_rule(F.col("host"), F.col("path"), rules, "name").alias("rule"),
        # Urls that a rule decides are not searched for terms.
        F.coalesce(by_rule, vocabulary_verdict()(F.when(by_rule.isNull(), F.col("url")))).alias("verdict"),
    )


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every url of the ``pages`` table with its verdict."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
