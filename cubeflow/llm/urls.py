"""Judges URLs: by rules first, then by the words that their hosts and paths are made of.

Host names run words together. A unigram model splits them again with the Viterbi
algorithm, with word counts of the texts at hand, and multinomial naive Bayes weighs
the words found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.tables import set_aside

#: Names of sites that training data should not come from, split into words.
UNWANTED_NAMES = """
online pharmacy, discount pharmacy, buy viagra, generic viagra, cialis discount, diet pills, weight loss pills, sleeping pills online,
cheap meds, cheap steroids, buy steroids, no prescription meds, miracle diet, lose weight fast, male enhancement, herbal enhancement pills,
online casino, casino bonus, casino slots, vegas casino, live casino, mobile casino games, casino royal bonus, gambling online,
gambling bonus, gamble now, gamblers paradise, sports betting, betting odds, betting tips, best bets, bet and win, live bet, bet bonus,
poker bonus, online poker, poker room, strip poker, slots jackpot, free slots, mega jackpot, jackpot winner, lottery winner, win lottery,
win big money, win free prizes, win iphone, roulette bonus, blackjack online, bingo bonus, bookmaker odds, wager online,
adult video, adult dating, adult movies, adult chat, adult toys, adult cams, porn tube, free porn, porn videos, porn stars, porno movies,
xxx video, xxx movies, xxx tube, sex cams, sex chat, sex videos, free sex, sex dating, sexy girls, hot girls, hot babes, hot escort,
escort service, escort girls, nude girls, nude pics, naked girls, naked celebs, erotic stories, erotic massage, fetish videos, webcam girls,
hookup tonight, milf tube, hentai tube, link farm, link spam, spam mailer, spam tools, spam bot, content farm, click farm, bulk mailer,
backlinks cheap, buy backlinks, seo backlinks, payday loans, payday advance, fast loans, instant loan, instant cash, quick cash loan,
bad credit loans, cheap loans, easy money, earn money fast, make money online, get rich quick, millionaire secret, forex profit,
forex signals, binary options profit, crypto giveaway, free crypto bonus, bitcoin doubler, bitcoin profit, free bitcoin, replica watches,
replica handbags, fake watches, fake passport, fake id, fake diploma, cheap replica, cheap rolex, cheap jerseys, cracked software,
crack download, warez download, warez forum, torrent crack, pirate torrent, torrent movies free, serial keygen, keygen free, free hacks,
hack tool, password hack, cheat codes hack, free download manager crack, ads server, ads network, ads click, ad tracker, ad server, ad click,
click ads, click tracker, pixel tracker, popup ads, banner ads, traffic exchange, affiliate clicks, free followers, buy followers,
buy likes, free likes, free gift cards, gift card generator, free coupons, free trial offer, hot deals now, cheap deals, discount outlet,
essay writing cheap, buy essay, virus scan free alert, prize winner, claim prize
"""
#: Names of sites that are fine, split the same way.
WANTED_NAMES = """
daily news, city news, world news, evening news, science news, news archive, local newspaper, morning post, weekly times, science journal,
medical journal, law journal, history journal, law review, history museum, art museum, museum of science, public library, city library,
digital library, free library, library archive, weather report, weather forecast, mountain weather, travel guide, city guide, garden guide,
travel blog, travel stories, cooking recipes, family recipes, bread recipes, baking blog, kitchen stories, open source software,
free software, software docs, software engineering, code docs, developer blog, developer forum, python code, data science, computer science,
machine learning, my blog, photo blog, tech blog, book blog, photo gallery, art gallery, modern art, music school, high school, primary school,
language school, school of music, state university, city university, university press, college of art, research institute, physics institute,
space agency, space science, health service, public health, mental health, health research, children hospital, city hospital, medical centre,
sports club, football club, tennis club, chess club, running club, sports news, football news, cycling routes, book review, film review,
film festival, music festival, music archive, video archive, video lectures, online course, online dictionary, online encyclopedia,
language learning, learn english, english grammar, local history, family history, family tree, military history, car repair, home repair,
bike repair, car club, classic cars, farm shop, organic farm, dairy farm, family farm, wind farm, farm animals, wild birds, bird watching,
animal rescue, national park, nature reserve, river trust, forest trail, hiking trails, world atlas, world map, street map, theatre company,
opera house, community theatre, radio station, public radio, train times, bus times, railway track, track and field, bank holidays, savings bank,
credit union, city council, town hall, parish church, church history, government statistics, national statistics, national archive, tax office,
court records, human rights, legal advice, consumer advice, parents advice, gardening tips, home garden, flower shop, coffee house, tea house,
village bakery, mountain hotel, lake district, adult education, adult learning, women writers, short stories, poetry corner, free speech,
maths games, board games, card games, puzzle page, knitting patterns, wood working, architecture review, engineering journal, energy agency,
environment news, climate research, ocean science, earth observatory, star charts, contact page, about us, press office, annual report
"""
#: Inflected forms of a word count as one if they start with the same letters, so many at most.
STEM = 5
#: Words are no longer than a part of a host name can be.
LONGEST_WORD = 63


class Rule(NamedTuple):
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _names(text: str) -> list[list[str]]:
    return [name.split() for name in text.replace("\n", " ").split(",")]


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each ``word`` of all texts occurs, as ``n``. Words that no host name can hold are left out."""
    words = docs.select(F.explode(F.split(F.lower(text_column), r"[^\p{L}]+")).alias("word"))
    return words.where(F.col("word").rlike(f"^[a-z]{{2,{LONGEST_WORD}}}$")).groupBy("word").agg(F.count("*").alias("n"))


class NameModel:
    """A unigram model of the words in both kinds of names and in a corpus of ``corpus_words``
    words, and the classes of naive Bayes, which only the names teach.

    Counts of the corpus are given with each name: those of the words that it may hold."""

    def __init__(self, unwanted: str = UNWANTED_NAMES, wanted: str = WANTED_NAMES, prior: float = 0.2, corpus_words: int = 0) -> None:
        bad, good = (Counter(w for name in _names(text) for w in name) for text in (unwanted, wanted))
        names = bad + good
        # Together, the names weigh at least a hundredth of the corpus: few texts speak of casinos.
        weight = max(1.0, corpus_words / 100 / sum(names.values()))
        self.listed = {word: n * weight for word, n in names.items()}
        self.total = corpus_words + sum(self.listed.values())
        bad, good = (Counter(w[:STEM] for w in counts.elements()) for counts in (bad, good))
        stems = bad | good
        seen = lambda counts, w: log((counts[w] + 0.5) / (sum(counts.values()) + 0.5 * len(stems)))
        self.evidence = {w: seen(bad, w) - seen(good, w) for w in stems}
        self.prior = log(prior / (1 - prior))

    def split(self, name: str, corpus: Mapping[str, int] = {}) -> list[tuple[str, bool]]:
        """The likeliest words of ``name``, and whether each is known. Letters outside known words cost more than any word."""
        letter = log(self.total) + 3
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1][0] + letter, end - 1, False)]
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                if n := corpus.get(word, 0) + self.listed.get(word, 0):
                    options.append((best[start][0] - log(n / self.total), start, True))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            _, start, known = best[end]
            words.append((name[start:end], known))
            end = start
        return words[::-1]

    def score(self, part: str, corpus: Mapping[str, int] = {}) -> float:
        """How much a part of a name speaks for an unwanted site, as log odds. It counts if known
        words make up most of it; words that no listed name has speak for neither side."""
        known = [word for word, listed in self.split(part, corpus) if listed]
        return sum(self.evidence.get(w[:STEM], 0.0) for w in known) if 10 * sum(map(len, known)) >= 8 * len(part) else 0.0


def score_parts(parts: DataFrame, words: DataFrame, model: NameModel) -> DataFrame:
    """The ``score`` of each different ``part``. Each gets a dictionary of its own: the words of the corpus that it holds."""
    parts = parts.select("part").distinct()
    places = parts.select("part", F.explode(F.sequence(F.lit(1), F.length("part"))).alias("start"))
    longest = F.least(F.lit(LONGEST_WORD), F.length("part") - F.col("start") + 1)
    pieces = places.select("part", "start", F.explode(F.sequence(F.lit(1), longest)).alias("length"))
    pieces = pieces.where("length > 1").select("part", F.substring("part", F.col("start"), F.col("length")).alias("word"))
    held = pieces.join(words, "word").groupBy("part").agg(F.collect_set(F.struct("word", "n")).alias("held"))

    @F.pandas_udf("double")
    def score(part: pd.Series, word: pd.Series, n: pd.Series) -> pd.Series:
        none: list = []
        return pd.Series([model.score(p, dict(zip(none if w is None else w, none if m is None else m))) for p, w, m in zip(part, word, n)], dtype="float64")

    return parts.join(held, "part", "left").select("part", score("part", "held.word", "held.n").alias("score"))


def score_names(names: DataFrame, words: DataFrame, model: NameModel) -> DataFrame:
    """Log odds that a site is unwanted, for each different ``host`` and ``path`` with any letters.

    A path says less about a site than its name, so it weighs half. Scores are summed in
    millionths: the order of rows cannot change a verdict."""
    letters = lambda text: F.regexp_extract_all(text, F.lit("[a-z]+"), F.lit(0))
    weighed = lambda parts, weight: F.transform(parts, lambda p: F.struct(p.alias("part"), F.lit(weight).alias("weight")))
    path = letters(F.regexp_replace(F.lower("path"), "[0-9]+", ""))
    parts = names.select("host", "path").distinct().select("host", "path", F.inline(F.concat(weighed(letters(F.col("host")), 1.0), weighed(path, 0.5))))
    scored = parts.join(score_parts(parts, words, model), "part")
    total = F.sum(F.round(F.col("score") * F.col("weight") * 1_000_000).cast("long")) / 1_000_000
    return scored.groupBy("host", "path").agg((total + model.prior).alias("unwanted"))


def _by_rules(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url", words: DataFrame | None = None) -> DataFrame:
    """Every row of ``pages`` (as struct ``doc``) with ``host``, ``path``, the ``rule`` that decides
    (or null) and the ``verdict``, "allow" or "block".

    ``words`` has counts from :func:`word_counts`; it is read several times, so it should be
    stored. A null URL, or one without ``://``, has an empty host and path, and is allowed.
    Of rules of equal length that fit, the last one decides. Repeated rows each get a verdict.
    """
    words = pages.sparkSession.createDataFrame([], "word string, n long") if words is None else words
    model = NameModel(corpus_words=words.agg(F.sum("n")).first()[0] or 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda group: F.coalesce(F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    frame, doc = set_aside(pages, host=F.translate(part(1), upper, lower), path=part(2))
    rule, verdict = _by_rules(rules)
    frame = frame.withColumns({"rule": rule, "decided": verdict})
    names = score_names(frame.where("decided is null"), words, model)
    method = F.when(F.col("unwanted") > 0, "block").otherwise("allow")
    return frame.join(names, ["host", "path"], "left").select(doc, "host", "path", "rule", F.coalesce("decided", method).alias("verdict"))
