"""Quality rules combined by weak supervision.

Each rule looks at simple measures of a text and votes for it, against it, or
abstains.  How far each rule can be trusted isn't given: expectation
maximisation estimates it from how the rules agree with each other over the
whole corpus, and a document is kept by its posterior probability of being good
text.  An objection that the other rules never share carries little weight, so a
document that breaks such a rule is kept if the others vouch for it.

Measures, votes and the estimation are DataFrame expressions.  The estimation
sees only how often each combination of votes occurs, which the number of rules
bounds, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .mixing import let
from .storage import saved

SPLIT = r"[\x20\x09-\x0D]+"
STEPS = 25
#: How often a rule is expected to vote against a good text, and the weight of that expectation in corpora.
FALSE_ALARMS, PRIOR_WEIGHT = 0.01, 0.1
#: (name, condition for a vote against the text, condition for a vote in its favour); otherwise the rule abstains.
RULES = (
    ("few_symbols", "n_symbols > 0.10 * n_words", "n_symbols <= 0.03 * n_words"),
    ("mostly_letters", "n_marks > 0.08 * word_chars", "n_marks <= 0.05 * word_chars"),
    ("few_capitals", "n_capitals > 0.40 * word_chars", "n_capitals <= 0.15 * word_chars"),
    ("sentence_ends", "n_stops > 0.60 * n_words", "n_stops between 0.01 * n_words and 0.40 * n_words"),
    ("few_repeated_lines", "n_dup_lines > 0.30 * n_lines", "n_dup_lines <= 0.05 * n_lines"),
    ("few_repeated_passages", "n_repeat_words > 0.10 * n_words", "n_repeat_words <= 0.05 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 12 * n_words"),
)


def _repeated_words(hashes: Column) -> Column:
    """Words covered by 5-word windows that occur more than once, given the words' hashes."""

    def count(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - 5)
        windows = F.transform(starts, lambda i: F.xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    def covered(w: Column) -> Column:
        placed = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"])))
        at = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(at, lambda a: F.aggregate(F.transform(a, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(a, i + 1) - x, F.lit(5)))), F.lit(0), lambda s, x: s + x))

    return F.when(F.size(hashes) >= 5, let(hashes, count)).otherwise(0)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row per document; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    without = lambda characters: F.length("text") - F.length(F.regexp_replace("text", characters, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(F.transform(w, lambda x: F.xxhash64(x))).cast("long").alias("n_repeat_words"),
    )
    of_lines = lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id",
        let(F.filter(F.split("text", SPLIT), lambda x: x != ""), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        without(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+").cast("long").alias("n_marks"),
        without(r"\p{Lu}+").cast("long").alias("n_capitals"),
        without(r"[.!?]+").cast("long").alias("n_stops"),
    )
    return saved(measured).select("doc_id", "words.*", "lines.*", "n_symbols", "n_marks", "n_capitals", "n_stops")


def _good(votes: Column, model: Column) -> Column:
    """Posterior probability of good text under a model: share, and for each rule its accuracy on good and on bad texts."""
    start = model["share"] / (1 - model["share"])
    weigh = lambda v, r: F.when(v == 1, r["good"] / (1 - r["bad"])).when(v == -1, (1 - r["good"]) / r["bad"]).otherwise(F.lit(1.0))
    odds = F.aggregate(F.zip_with(votes, model["rules"], weigh), start, lambda a, x: a * x)
    return odds / (1 + odds)


def estimate_rules(votes: DataFrame, steps: int = STEPS) -> DataFrame:
    """Share of good texts, and each rule's accuracy on good and on bad ones, by expectation maximisation: one row.

    Starts from the view that a text is bad if any rule votes against it.  The
    prior FALSE_ALARMS is mild: what the corpus shows of a rule soon outweighs it.  One entry per combination of votes takes part, at most
    3 to the number of rules, so the steps run inside one expression.
    """
    seen = votes.groupBy("votes").agg(F.count("*").alias("n")).agg(F.collect_list(F.struct("votes", "n")).alias("seen"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def update(scored: Column) -> Column:
        """The model that fits given probabilities best."""
        n, n_good = add(F.transform(scored, lambda x: x["n"])), add(F.transform(scored, lambda x: x["n"] * x["p"]))

        def accuracy(j: Column) -> Column:
            voted = lambda v: F.filter(scored, lambda x: F.get(x["votes"], j) == v)
            good = lambda v: add(F.transform(voted(v), lambda x: x["n"] * x["p"]))
            bad = lambda v: add(F.transform(voted(v), lambda x: x["n"] * (1 - x["p"])))
            prior = PRIOR_WEIGHT * n + 1
            on_good = (good(1) + prior * (1 - FALSE_ALARMS)) / (good(1) + good(-1) + prior)
            return F.struct(on_good.alias("good"), ((bad(-1) + 1) / (bad(1) + bad(-1) + 2)).alias("bad"))

        rules = F.transform(F.sequence(F.lit(0), F.lit(len(RULES) - 1)), accuracy)
        return F.struct(((n_good + 1) / (n + 2)).alias("share"), rules.alias("rules"))

    score = lambda p: F.transform("seen", lambda x: F.struct(x["votes"].alias("votes"), x["n"].cast("double").alias("n"), p(x["votes"]).alias("p")))
    first = let(score(lambda v: F.when(F.array_contains(v, F.lit(-1)), 0.1).otherwise(0.9)), update)
    again = lambda model, _: let(score(lambda v: _good(v, model)), update)
    return seen.select(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first, again).alias("model"))


def quality(docs: DataFrame) -> DataFrame:
    """Measures, base rules and verdict for each document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or over a fifth of them in repeated 5-word
    passages), p_good, n_objections (rules that vote against the text) and kept (base
    rules passed and p_good at least a half).  The rules are weighed on the documents
    that pass the base rules, since only those await a verdict.  A null text counts as empty and fails; repeated rows each get their row; other
    columns are ignored; no rows give no rows.
    """
    vote = lambda against, favour: F.when(F.expr(against), -1).when(F.expr(favour), 1).otherwise(0)
    measures = text_measures(docs).withColumn("votes", F.array(*[vote(a, f) for _, a, f in RULES]))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    model = estimate_rules(measures.where(~failed)).select("model.*").first()
    rules = F.array(*[F.struct(F.lit(r["good"]).alias("good"), F.lit(r["bad"]).alias("bad")) for r in model["rules"]])
    model = F.struct(F.lit(model["share"]).alias("share"), rules.alias("rules"))
    objections = F.size(F.filter("votes", lambda v: v == -1))
    out = measures.withColumns({"base_failed": failed, "p_good": _good(F.col("votes"), model), "n_objections": objections})
    kept = ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "p_good", "n_objections", kept.alias("kept"))
