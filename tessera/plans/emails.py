"""Customer e-mail text jobs: contact masking, cleaning, term statistics, topic keywords and topic models.

Input table ``messages``: e-mails mostly in Czech.  Every cleaning step is a
``regexp_replace`` in a fixed order inside one projection, so the whole chain
runs in whole-stage code generation; ``(?U)`` makes ``\\w`` and ``\\b`` Unicode-aware.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import output_path, read_table

# Closing phrases; text from the first one onwards is a signature block.
CLOSINGS = ["S pozdravem", "Děkuji a zdravím", "S přáním hezkého dne", "Hezký den", "Díky"]
# Greetings removed together with any characters glued to them.
GREETINGS = ["Dobrý den", "Ahoj", "Zdravím", "Vážená paní", "Vážený pane"]
# Abbreviations and their expansions.
ABBREVIATIONS = {"např.": "například", "tzv.": "takzvaný", "tj.": "to je", "atd.": "a tak dále", "mj.": "mimo jiné"}
# Lone digits 1 to 5 spelled out.
DIGIT_WORDS = {"1": "jedna", "2": "dva", "3": "tři", "4": "čtyři", "5": "pět"}
# Default stop words removed before counting terms.
STOP_WORDS = ["a", "i", "v", "se", "na", "je", "to", "že", "jsem", "bych", "když", "který"]
# Given names and cities deleted before messages are shared.
GIVEN_NAMES = ["Alžběta", "Bořek", "Dalimil", "Ema", "Hedvika", "Ivoš", "Jarmila", "Kvido", "Libuše", "Milada", "Norbert", "Otýlie",
               "Radim", "Slavěna", "Tadeáš", "Vendula", "Zbyněk", "Žofie", "Čestmír", "Řehoř", "Bohdana", "Ctibor", "Drahoslava",
               "Vratislav"]
CITIES = ["Praha", "Brno", "Ostrava", "Plzeň"]

EMAIL_RX = r"(?U)[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
WEB_RX = r"(?iU)(?<!\S)(?:www|http)\S*"
PHONE_RX = r"tel \d+(?: \d+)*(?=[\s.!?]|$)"
DATE_LONG_RX = r"(?U)\b\d{1,2}\. ?\d{1,2}\. ?\d{4}\b"
DATE_SHORT_RX = r"(?U)\b\d{1,2}\. ?\d{1,2}\."
TIME_RX = r"(?U)\b\d{1,2}:\d{2}\b"


def _alt(words: Sequence[str]) -> str:
    return "(?:" + "|".join(r"\Q" + w + r"\E" for w in sorted(words, key=len, reverse=True)) + ")"


def mask_contacts(c: Column) -> Column:
    """E-mails, web addresses, phone numbers, dates and times replaced, all else unchanged."""
    c = F.regexp_replace(c, EMAIL_RX, "email")
    c = F.regexp_replace(c, WEB_RX, "website")
    c = F.regexp_replace(c, PHONE_RX, "")
    c = F.regexp_replace(c, DATE_LONG_RX, "datum")
    c = F.regexp_replace(c, DATE_SHORT_RX, "datum")
    return F.regexp_replace(c, TIME_RX, "cas")


def clean_text(body: Column) -> Column:
    """The full cleaning chain, in order, as one expression."""
    c = F.regexp_replace(body, r"[\r\n]+", " ")
    c = F.regexp_replace(c, r"<[^>]*>", "")
    c = F.regexp_replace(c, r"(?U)\b[A-Z]+\d+[A-Z]+\b", "id")
    c = F.regexp_replace(c, r"(?s)" + _alt(CLOSINGS) + r".*$", "")
    c = F.regexp_replace(c, _alt(GREETINGS) + r"\S*", "")
    c = mask_contacts(c)
    for abbr, full in ABBREVIATIONS.items():
        c = F.regexp_replace(c, r"(?U)(?<!\w)\Q" + abbr + r"\E", full)
    c = F.regexp_replace(c, r"(?U)\b(?=\w*\d)(?=\w*[^\W\d])\w+\b", "")
    for d, word in DIGIT_WORDS.items():
        c = F.regexp_replace(c, r"(?U)(?<![\w.,])" + d + r"(?![\w.,]\d|\w)", word)
    c = F.regexp_replace(c, r"(?U)\b\d+\b", "")
    c = F.regexp_replace(c, r"(.)\1+", "$1")
    c = F.regexp_replace(c, r"[\p{P}\p{S}]", "")
    c = F.lower(c)
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def email_contact_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body with contact details and date-times masked, one row per message with a body."""
    m = _messages(spark, data_dir).filter(F.col("body").isNotNull())
    return m.select("msg_id", mask_contacts(F.col("body")).alias("masked_body"))


def _plain(word: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c))


def email_anonymized_bodies(spark: SparkSession, data_dir: str, names: Sequence[str] = GIVEN_NAMES,
                            cities: Sequence[str] = CITIES) -> DataFrame:
    """Masked bodies without the listed names and cities, also if written without accents, and the number of deletions."""
    people = {form for n in names for w in (n, _plain(n)) for form in (w, w[0].lower() + w[1:])}
    places = {form for c in cities for form in (c, _plain(c))}
    body, removed = F.col("masked_body"), F.lit(0)
    for words in (people, places):
        if words:
            whole = r"(?<![\p{L}\p{M}\p{N}_])" + _alt(sorted(words)) + r"(?![\p{L}\p{M}\p{N}_])"
            removed = removed + F.regexp_count(body, F.lit(whole))
            body = F.regexp_replace(body, whole, "")
    return email_contact_masking(spark, data_dir).select("msg_id", body.alias("anonymous_body"), removed.cast("int").alias("removed"))


def email_duplicate_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose exact body occurs at least twice, with the first message id and copy count."""
    m = _messages(spark, data_dir).filter(F.col("body").isNotNull() & (F.col("body") != ""))
    g = m.groupBy("body").agg(F.min("msg_id").alias("first_msg_id"), F.count(F.lit(1)).alias("copies")).filter(
        F.col("copies") >= 2)
    return m.join(g, "body").select("msg_id", "first_msg_id", "copies",
                                    (F.col("msg_id") == F.col("first_msg_id")).alias("is_first"))


EMAIL_DUPLICATE_BODIES_SQL = """
WITH m AS (SELECT * FROM messages WHERE body IS NOT NULL AND body <> ''),
g AS (SELECT body, min(msg_id) AS first_msg_id, count(*) AS copies FROM m GROUP BY 1 HAVING count(*) >= 2)
SELECT msg_id, first_msg_id, copies, msg_id = first_msg_id AS is_first FROM m JOIN g USING (body)
"""


def clean_corpus(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept ``msg_id, clean_text``, report of rows removed by the length filter and by dedup)."""
    # As the element of an array the text is cleaned once; a filter on it would otherwise repeat the whole chain.
    c = messages.filter(F.col("body").isNotNull()).select("msg_id", "topic", F.explode(F.array(clean_text(F.col(
        "body")))).alias("clean_text"))
    long_enough = c.filter(F.size(F.split(F.col("clean_text"), " ")) >= 2)
    kept = long_enough.groupBy("clean_text").agg(F.min_by(F.struct("msg_id", "topic"), F.col("msg_id")).alias("m"))
    kept = kept.select(F.col("m.msg_id").alias("msg_id"), "clean_text", F.col("m.topic").alias("topic"))
    report = c.agg(F.count(F.lit(1)).alias("cleaned")).select(
        "cleaned",
        (F.col("cleaned") - long_enough.agg(F.count(F.lit(1))).scalar()).alias("removed_short"),
        (long_enough.agg(F.count(F.lit(1))).scalar() - kept.agg(F.count(F.lit(1))).scalar()).alias("removed_repeats"))
    return kept, report


def email_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, length-filtered and deduplicated corpus; the corpus and a removal report are written."""
    kept, report = clean_corpus(_messages(spark, data_dir))
    report.write.mode("overwrite").parquet(output_path(spark, "email_clean_corpus", "report"))
    path = output_path(spark, "email_clean_corpus", "corpus")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("msg_id", "clean_text")


def tokens(clean: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Whitespace tokens in order with stop words removed."""
    toks = F.regexp_extract_all(clean, F.lit(r"\S+"), 0)
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = clean_corpus(_messages(spark, data_dir))
    return kept.select("msg_id", "topic", tokens(F.col("clean_text")).alias("tokens"))


def email_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, documents and rank per term of the cleaned corpus."""
    t = corpus_tokens(spark, data_dir).select("msg_id", F.explode("tokens").alias("term"))
    agg = t.groupBy("term").agg(F.count(F.lit(1)).alias("count"), F.count_distinct("msg_id").alias("documents"))
    return agg.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.col("term").cast("binary")))
                          .cast("int"))


def bow_tokens(tok: Column) -> Column:
    """Tokens of two or more word characters (after stop-word removal)."""
    return F.filter(tok, lambda t: t.rlike(r"(?U)^\w{2,}$"))


def ngrams(tok: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(tok) - n), lambda i: F.array_join(F.slice(tok, i + 1, n), " "))


def bag_of_words(toks: DataFrame, n_min: int = 1, n_max: int = 3) -> DataFrame:
    """Count of each n-gram per message, from the message's own sorted n-grams, so that these are never shuffled."""
    texts = toks.select("msg_id", bow_tokens(F.col("tokens")).alias("t")).groupBy("msg_id").agg(F.collect_list("t").alias("texts"))

    def sorted_ngrams(n: int) -> Column:
        return F.sort_array(F.flatten(F.transform("texts", lambda t: F.when(F.size(t) >= n, ngrams(t, n)).otherwise(
            F.array().cast("array<string>")))))

    grams = texts.select("msg_id", F.explode(F.array(*(F.struct(F.lit(n).alias("n"), sorted_ngrams(n).alias("g"))
                                                       for n in range(n_min, n_max + 1)))).alias("c")).select("msg_id", "c.n", "c.g")
    # Equal n-grams lie side by side: each run of them ends where the next one starts.
    first = F.filter(F.sequence(F.lit(0), F.size("g") - 1), lambda i: (i == 0) | (F.get("g", i) != F.get("g", i - 1)))
    runs = grams.where(F.size("g") > 0).select("msg_id", "n", "g", F.explode(F.array(first)).alias("first"))
    ends = F.concat(F.slice("first", F.lit(2), F.size("first")), F.array(F.size("g")))
    counts = F.zip_with("first", ends, lambda i, end: F.struct(F.get("g", i).alias("ngram"), (end - i).cast("long").alias("count")))
    return runs.select("msg_id", "n", F.explode(counts).alias("c")).select("msg_id", "c.ngram", "n", "c.count")


def email_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of word n-grams (1 to 3) per message."""
    return bag_of_words(corpus_tokens(spark, data_dir))


def topic_keywords(toks: DataFrame, topic: str = "topic", n: int = 15) -> DataFrame:
    """Class TF-IDF: ``tf(t, c) * ln(1 + A / f_t)`` with A the mean tokens per class; top n per class."""
    t = toks.filter(F.col(topic).isNotNull()).select(topic, F.explode("tokens").alias("term"))
    per = t.groupBy(topic, "term").agg(F.count(F.lit(1)).alias("_n"))
    size = per.groupBy(topic).agg(F.sum("_n").alias("_tot"))
    freq = per.groupBy("term").agg(F.sum("_n").alias("_f"))
    avg_tokens = size.agg(F.avg("_tot")).scalar()
    s = per.join(size, topic).join(freq, "term").select(
        topic, "term", (F.col("_n") / F.col("_tot") * F.log(1 + avg_tokens / F.col("_f"))).alias("score"))
    r = F.row_number().over(Window.partitionBy(topic).orderBy(F.desc("score"), F.col("term").cast("binary")))
    return s.withColumn("rank", r.cast("int")).filter(F.col("rank") <= n).select(topic, "rank", "term", "score")


def email_topic_keywords(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Top class-TF-IDF keywords of each labelled topic."""
    return topic_keywords(corpus_tokens(spark, data_dir), "topic", n)


def email_merge_topics(spark: SparkSession, data_dir: str,
                       groups: Sequence[Sequence[str]] = (("complaint", "billing"),)) -> DataFrame:
    """Merge listed topics under their first label, then recompute keywords and sizes."""
    toks = corpus_tokens(spark, data_dir)
    label = F.col("topic")
    for g in groups:
        label = F.when(F.col("topic").isin(list(g)), F.lit(g[0])).otherwise(label)
    toks = toks.withColumn("topic", label)
    kw = topic_keywords(toks, "topic")
    sizes = toks.filter(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    return kw.join(sizes, "topic").select("topic", "size", "rank", "term", "score")


def email_pair_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over keyword pairs of ``P(a,b) - P(a)P(b)`` by document presence, per topic (top 10 words)."""
    toks = corpus_tokens(spark, data_dir)
    words = topic_keywords(toks, "topic", 10).select("topic", "term")
    n_docs = toks.agg(F.count(F.lit(1))).scalar()
    present = toks.select("msg_id", F.explode(F.array_distinct("tokens")).alias("term")).join(
        words.select("term").distinct(), "term", "left_semi")
    p1 = present.groupBy("term").agg((F.count(F.lit(1)) / n_docs).alias("p"))
    tw = present.join(words, "term")
    a, b = tw.alias("a"), tw.alias("b")
    joint = a.join(b, (F.col("a.msg_id") == F.col("b.msg_id")) & (F.col("a.topic") == F.col("b.topic")) &
                   (F.col("a.term") < F.col("b.term"))).groupBy(F.col("a.topic").alias("topic"),
                                                                F.col("a.term").alias("ta"),
                                                                F.col("b.term").alias("tb")).agg(
        (F.count(F.lit(1)) / n_docs).alias("pab"))
    wa, wb = words.alias("wa"), words.alias("wb")
    pairs = wa.join(wb, (F.col("wa.topic") == F.col("wb.topic")) & (F.col("wa.term") < F.col("wb.term"))).select(
        F.col("wa.topic").alias("topic"), F.col("wa.term").alias("ta"), F.col("wb.term").alias("tb"))
    pa = p1.select(F.col("term").alias("ta"), F.col("p").alias("pa"))
    pb = p1.select(F.col("term").alias("tb"), F.col("p").alias("pb"))
    sc = pairs.join(joint, ["topic", "ta", "tb"], "left").join(pa, "ta", "left").join(pb, "tb", "left").select(
        "topic", (F.coalesce("pab", F.lit(0.0)) - F.coalesce("pa", F.lit(0.0)) * F.coalesce("pb", F.lit(0.0))).alias(
            "v"))
    per = sc.groupBy("topic").agg(F.avg("v").alias("coherence"))
    nw = words.groupBy("topic").agg(F.count(F.lit(1)).cast("int").alias("n_words"))
    return nw.join(per, "topic", "left").select("topic", "n_words",
                                               F.when(F.col("n_words") >= 2, F.col("coherence")).alias("coherence"))


def email_lda_topics(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """LDA topic mixture and dominant topic per message; top terms and the model are written."""
    toks = corpus_tokens(spark, data_dir).select("msg_id", bow_tokens(F.col("tokens")).alias("t")).filter(
        F.size("t") > 0)
    # The vocabulary holds every term: its default size would drop rare ones.
    cv = CountVectorizer(inputCol="t", outputCol="features", vocabSize=2**31 - 1).fit(toks)
    data = cv.transform(toks)
    # Every pass of the fit reads all messages, whose counts are kept so that they aren't cleaned and counted again.
    model = LDA(k=k, seed=seed, maxIter=50, optimizer="online").fit(data.select("features").checkpoint())
    vocab = cv.vocabulary
    terms = spark.createDataFrame([(t["topic"], [vocab[i] for i in t["termIndices"]], t["termWeights"])
                                   for t in model.describeTopics(10).collect()],
                                  "topic int, terms array<string>, termWeights array<double>")
    terms.write.mode("overwrite").parquet(output_path(spark, "email_lda_topics", "top_terms"))
    model.write().overwrite().save(output_path(spark, "email_lda_topics", "model"))
    cv.write().overwrite().save(output_path(spark, "email_lda_topics", "vectorizer"))
    mix = vector_to_array(F.col("topicDistribution"))
    out = model.transform(data).select("msg_id", mix.alias("topic_mix"))
    return out.select("msg_id", "topic_mix", (F.array_position("topic_mix", F.array_max("topic_mix")) - 1).cast(
        "int").alias("dominant_topic"))
