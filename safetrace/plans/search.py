"""Similarity search and question answering with graph evidence.

Questions are processed as a table; every answer carries ``query_id``. Search
is exact: corpus batches are scored against bounded blocks of question
vectors, and only each task's local top-k rows are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from safetrace.functions.names import family_key
from safetrace.operators import vectors as V
from safetrace.operators.band_join import YearBandJoin
from safetrace.operators.knn_join import NeighbourJoin
from safetrace.operators.ranking import top_k
from safetrace.plans import complaints as cp
from safetrace.plans import graphs as gb
from safetrace.plans import investigations as inv
from safetrace.plans import recalls as rc
from safetrace.plans import vectors as pvx
from safetrace.sources.tables import read_table

DIM = 256
HIT_COLUMNS = ["query_id", "rank", "vec_id", "doc_id", "chunk_idx", "score"]


# Reference SQL: top 15 passages per question by cosine under its filters.
KNN_SEARCH_SQL = """
WITH q AS (SELECT query_id, coalesce(source_type, 'recall') AS st, make AS qmake, year AS qyear, embedding AS qv
           FROM questions),
p AS (SELECT * FROM passage_vectors
      WHERE embedding IS NOT NULL AND len(embedding) = 256 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
        AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))),
s AS (SELECT query_id, vec_id, doc_id, chunk_idx,
             list_dot_product(qv::DOUBLE[], embedding::DOUBLE[])
               / (sqrt(list_dot_product(qv::DOUBLE[], qv::DOUBLE[])) * sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]))) AS score
      FROM q JOIN p ON p.source = q.st AND (q.qmake IS NULL OR p.make = q.qmake) AND (q.qyear IS NULL OR p.year = q.qyear))
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, doc_id, chunk_idx, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s) WHERE rank <= 15"""


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "questions")
    return q.withColumn("source_type", F.coalesce(F.col("source_type"), F.lit("recall")))


def search(qs: DataFrame, corpus: DataFrame, k: int, filters: list[tuple[str, str]],
           metric: str = "cosine", dim: int = DIM) -> DataFrame:
    hits = V.knn_topk(qs, corpus, k=k, dim=dim, query_id="query_id", query_vec="embedding",
                      corpus_vec="embedding", corpus_id="vec_id", payload=["doc_id", "chunk_idx"],
                      metric=metric, filters=filters)
    return hits.select("query_id", F.col("rank").cast("int"), "vec_id", "doc_id", "chunk_idx", "score")


def knn_hits(spark: SparkSession, tables_dir: str, k: int = 15, source_types: list[str] | None = None) -> DataFrame:
    """Top-k passages per question in the collection its source type names, under its filters.

    Each collection is read by itself and scored for its own questions only.
    """
    qs = questions(spark, tables_dir)
    asked = source_types or [r.source_type for r in qs.select("source_type").distinct().orderBy("source_type").collect()] or ["recall"]
    found = [search(qs.filter(F.col("source_type") == s), pvx.valid_passages(spark, tables_dir, s), k, [("make", "make"), ("year", "year")])
             for s in asked]
    return reduce(DataFrame.unionByName, found)


def knn_search(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    return knn_hits(spark, tables_dir, k)


def knn_filtered(spark: SparkSession, tables_dir: str, where: dict | None = None, k: int = 15) -> DataFrame:
    """Every question's ``k`` nearest complaint passages among those whose payload equals every given value.

    ``where`` maps make, model, year or component to a value for all questions; an empty one admits
    all passages. Without it each question's own make and year count, where it has them.
    """
    corpus, qs = pvx.valid_passages(spark, tables_dir, "complaint"), questions(spark, tables_dir)
    for field, value in (where or {}).items():
        corpus = corpus.filter(F.col("year") == int(value) if field == "year" else F.trim(field) == str(value).strip())
    own = [("make", "make"), ("year", "year")] if where is None else []
    if own:
        corpus, qs = (df.withColumn("make", F.trim("make")) for df in (corpus, qs))
    return search(qs, corpus, k, own).select("query_id", "rank", "vec_id", "doc_id", "score")


def project_questions(qs: DataFrame, model: dict, collection_dim: int) -> DataFrame:
    """Project 256-d questions with the collection's model; collection-length ones pass; others fail."""
    lengths = [r[0] for r in qs.select(F.size("embedding")).distinct().collect()]  # a handful of lengths
    bad = [n for n in lengths if n not in (model["dim"], collection_dim)]
    if bad:
        raise ValueError(f"question vectors of length {bad} match neither the model nor the collection")
    full = qs.filter(F.size("embedding") == model["dim"])
    proj = V.project(full, "embedding", model["mean"], model["components"], "reduced", ["query_id"]) \
        .select("query_id", F.col("reduced").alias("embedding"))
    if collection_dim == model["dim"]:
        return qs.select("query_id", "embedding")
    same = qs.filter(F.size("embedding") == collection_dim).select("query_id", "embedding")
    return proj.unionByName(same)


def reduced_complaints(spark: SparkSession, tables_dir: str, n_components: int) -> tuple[dict, DataFrame]:
    """The PCA model of the complaint collection, and the collection reduced by it."""
    model = pvx.fit_complaint_pca(spark, tables_dir, n_components)
    corpus = pvx.valid_passages(spark, tables_dir, "complaint")
    reduced = V.project(corpus, "embedding", model["mean"], model["components"], "embedding",
                        ["vec_id", "doc_id", "chunk_idx", "make", "year"])
    return model, reduced.filter(F.col("embedding_norm") > 0)


def knn_projected(spark: SparkSession, tables_dir: str, k: int = 15, n_components: int = 64) -> DataFrame:
    """Search the PCA-reduced complaint collection with projected questions."""
    model, reduced = reduced_complaints(spark, tables_dir, n_components)
    qs = project_questions(questions(spark, tables_dir), model, n_components)
    hits = V.knn_topk(qs, reduced, k=k, dim=n_components, query_id="query_id", query_vec="embedding",
                      corpus_vec="embedding", corpus_id="vec_id", payload=[], metric="cosine")
    return hits.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def knn_self_join(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k inner-product neighbors of every recall passage; the passage itself removed after the cut."""
    corpus = pvx.valid_passages(spark, tables_dir, "recall", nonzero=False)
    hits = NeighbourJoin(corpus, k=k, dim=DIM, vec="embedding", vec_id="vec_id").neighbours()
    return (hits.select(F.col("query_id").alias("query_vec_id"), F.col("rank").cast("int"), "vec_id", "score")
            .filter(F.col("query_vec_id") != F.col("vec_id")))


def collapse_hits(hits: DataFrame) -> DataFrame:
    """Best score per (question, document)."""
    return hits.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))


def _rank(df: DataFrame, key: str) -> DataFrame:
    # per-question answers hold at most k rows, so this window is small per partition
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(key))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def recall_answers(hits: DataFrame, valid_rec: DataFrame) -> DataFrame:
    best = collapse_hits(hits).withColumnRenamed("doc_id", "campaign_no")
    det = best.join(valid_rec.select("campaign_no", "recall_date", "make", "model", "year", "component", "subject"),
                    "campaign_no")
    mm = F.concat_ws(" ", "make", "model")
    title = F.concat_ws(" - ", F.col("component"), F.when(mm != "", mm))
    return _rank(det, "campaign_no").select(
        "query_id", "campaign_no", "score", "rank", "recall_date", "make", "model", "year", "component",
        "subject", F.when(title != "", title).alias("title"))


# Reference SQL: recall campaigns behind each recall question's top passages, best score per campaign.
ASK_RECALLS_SQL = f"""
WITH h AS ({KNN_SEARCH_SQL}),
q AS (SELECT query_id FROM questions WHERE coalesce(source_type, 'recall') = 'recall'),
best AS (SELECT h.query_id, h.doc_id AS campaign_no, max(h.score) AS score
         FROM h JOIN q ON h.query_id = q.query_id GROUP BY h.query_id, h.doc_id),
v AS ({rc.INGEST_RECALLS_SQL}),
d AS (SELECT best.*, v.recall_date, v.make, v.model, v.year, v.component, v.subject
      FROM best JOIN v ON best.campaign_no = v.campaign_no)
SELECT query_id, campaign_no, score,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, campaign_no) AS INTEGER) AS rank,
       recall_date, make, model, year, component, subject,
       nullif(concat_ws(' - ', component, nullif(concat_ws(' ', make, model), '')), '') AS title
FROM d"""


def ask_recalls(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Recall campaigns behind each recall question's top passages, with graph properties."""
    hits = knn_hits(spark, tables_dir, k, ["recall"])
    return recall_answers(hits, rc.valid_recalls(spark, tables_dir))


# Reference SQL: investigations behind each investigation question's top passages, with related recalls.
ASK_INVESTIGATIONS_SQL = f"""
WITH h AS ({KNN_SEARCH_SQL}),
q AS (SELECT query_id FROM questions WHERE coalesce(source_type, 'recall') = 'investigation'),
best AS (SELECT h.query_id, h.doc_id AS action_no, max(h.score) AS score
         FROM h JOIN q ON h.query_id = q.query_id GROUP BY h.query_id, h.doc_id),
vi AS ({inv.INGEST_INVESTIGATIONS_SQL}),
nodes AS (SELECT action_no, open_date, close_date, subject, year, component FROM (
            SELECT *, row_number() OVER (PARTITION BY action_no ORDER BY open_date DESC NULLS LAST,
                   close_date DESC NULLS LAST, year DESC NULLS LAST, component DESC NULLS LAST,
                   summary DESC NULLS LAST, subject DESC NULLS LAST) AS rn FROM vi) WHERE rn = 1),
rel AS (SELECT vi.action_no, list_sort(list(DISTINCT vi.campaign_no)) AS related_recalls
        FROM vi JOIN ({rc.INGEST_RECALLS_SQL}) r ON vi.campaign_no = r.campaign_no GROUP BY vi.action_no)
SELECT b.query_id, b.action_no, b.score,
       CAST(row_number() OVER (PARTITION BY b.query_id ORDER BY b.score DESC, b.action_no) AS INTEGER) AS rank,
       n.open_date, n.close_date, n.subject, n.year, n.component,
       coalesce(rel.related_recalls, []::VARCHAR[]) AS related_recalls
FROM best b JOIN nodes n ON b.action_no = n.action_no LEFT JOIN rel ON b.action_no = rel.action_no"""


def ask_investigations(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    hits = knn_hits(spark, tables_dir, k, ["investigation"])
    best = collapse_hits(hits).withColumnRenamed("doc_id", "action_no")
    vinv = inv.valid_investigations(spark, tables_dir)
    nodes = gb.investigation_nodes(vinv).select("action_no", "open_date", "close_date", "subject", "year",
                                                "component")
    links, _ = gb.relates_to(vinv, rc.valid_recalls(spark, tables_dir))
    related = (links.select(F.substr("src", F.lit(3)).alias("action_no"),
                            F.substr("dst", F.lit(3)).alias("campaign_no"))
               .groupBy("action_no").agg(F.array_sort(F.collect_set("campaign_no")).alias("related_recalls")))
    det = best.join(nodes, "action_no").join(related, "action_no", "left")
    det = det.withColumn("related_recalls", F.coalesce("related_recalls", F.array().cast("array<string>")))
    return _rank(det, "action_no").select("query_id", "action_no", "score", "rank", "open_date", "close_date",
                                          "subject", "year", "component", "related_recalls")


def ask_complaints(spark: SparkSession, tables_dir: str, k: int = 15, n_components: int | None = None) -> DataFrame:
    """Current complaints behind each complaint question's top passages.

    With ``n_components`` the search runs on the reduced collection, and questions are projected by its model.
    """
    if n_components is None:
        hits = knn_hits(spark, tables_dir, k, ["complaint"])
    else:
        model, corpus = reduced_complaints(spark, tables_dir, n_components)
        asked = questions(spark, tables_dir).filter("source_type = 'complaint'")
        qs = project_questions(asked, model, n_components).join(asked.select("query_id", "make", "year"), "query_id")
        hits = search(qs, corpus, k, [("make", "make"), ("year", "year")], dim=n_components)
    best = collapse_hits(hits).withColumnRenamed("doc_id", "cmplid")
    cur = cp.complaint_current(spark, tables_dir).select(
        F.col("CMPLID").alias("cmplid"), F.col("MAKETXT").alias("make"), F.col("MODELTXT").alias("model"),
        F.col("YEARTXT").alias("year"), F.col("COMPDESC").alias("component"))
    det = best.join(cur, "cmplid")
    return _rank(det, "cmplid").select("query_id", "cmplid", "score", "rank", "make", "model", "year", "component")


def _facets() -> dict:
    """Facet name to (value expression, how many values to keep)."""
    return {"make": (F.col("make"), 10), "model": (F.col("model"), 10), "component": (F.col("component"), 10),
            "make_component": (F.when(F.col("make").isNotNull() & F.col("component").isNotNull(),
                                      F.concat_ws(" | ", "make", "component")), 15)}


def facets(answers: DataFrame) -> DataFrame:
    items = F.array(*[F.struct(F.lit(name).alias("facet"), expr.cast("string").alias("value"))
                      for name, (expr, _) in _facets().items()])
    vals = (answers.select("query_id", F.explode(items).alias("f")).select("query_id", "f.*")
            .filter(F.col("value").isNotNull() & (F.trim("value") != "")))
    counts = vals.groupBy("query_id", "facet", "value").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, 15, [F.col("hits").desc(), F.col("value")], partition=["query_id", "facet"])
    limit = F.when(F.col("facet") == "make_component", 15).otherwise(10)
    return ranked.filter(F.col("rank") <= limit).select("query_id", "facet", "value", "hits", F.col("rank").cast("int"))


# Reference SQL: per question and facet the most frequent values among its recall answers.
HIT_FACETS_SQL = f"""
WITH a AS ({ASK_RECALLS_SQL}),
v AS (SELECT query_id, 'make' AS facet, make AS value FROM a
      UNION ALL SELECT query_id, 'model', model FROM a
      UNION ALL SELECT query_id, 'component', component FROM a
      UNION ALL SELECT query_id, 'make_component',
                       CASE WHEN make IS NOT NULL AND component IS NOT NULL THEN make || ' | ' || component END FROM a),
c AS (SELECT query_id, facet, value, count(*) AS hits FROM v WHERE value IS NOT NULL AND trim(value) <> ''
      GROUP BY query_id, facet, value),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id, facet ORDER BY hits DESC, value) AS rn FROM c)
SELECT query_id, facet, value, hits, CAST(rn AS INTEGER) AS rank FROM r
WHERE rn <= CASE WHEN facet = 'make_component' THEN 15 ELSE 10 END"""


def hit_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facets(ask_recalls(spark, tables_dir))


# Reference SQL: distinct answered campaigns per question and recall year.
HIT_TIMELINE_SQL = f"""
WITH a AS ({ASK_RECALLS_SQL})
SELECT query_id, CAST(year(recall_date) AS INTEGER) AS year, count(DISTINCT campaign_no) AS n
FROM a WHERE recall_date IS NOT NULL GROUP BY query_id, year(recall_date)"""


def hit_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = ask_recalls(spark, tables_dir).filter(F.col("recall_date").isNotNull())
    return (a.groupBy("query_id", F.year("recall_date").alias("year"))
            .agg(F.count_distinct("campaign_no").alias("n")))


def complaint_hits(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    """(query_id, CMPLID): the complaints behind every question's ``k`` best complaint passages, under its make and year."""
    return knn_filtered(spark, tables_dir, k=k).select("query_id", F.col("doc_id").alias("CMPLID")).distinct()


def hit_families(hits: DataFrame, current: DataFrame) -> DataFrame:
    """(query_id, make, model): the vehicle families of the current complaints that a question hit."""
    families = current.select("CMPLID", family_key("MAKETXT").alias("make"), family_key("MODELTXT").alias("model"))
    return hits.join(families, "CMPLID").select("query_id", "make", "model").dropna().distinct()


def family_matches(families: DataFrame, valid_rec: DataFrame, current: DataFrame, tolerance: int = 2) -> YearBandJoin:
    """Recalls and current complaints of each question's families, with model years at most ``tolerance`` apart.

    A recall without a year takes that of its date; rows without either match nothing.
    """
    recalls = valid_rec.select("campaign_no", family_key("make").alias("make"), family_key("model").alias("model"),
                               F.coalesce("year", F.year("recall_date")).alias("year"))
    complaints = current.select(F.col("CMPLID").alias("cmplid"), family_key("MAKETXT").alias("make"), family_key("MODELTXT").alias("model"),
                                F.col("YEARTXT").alias("year"))
    asked = families.select("make", "model").distinct()
    return YearBandJoin(recalls.join(families, ["make", "model"]), complaints.join(asked, ["make", "model"], "left_semi"), ["make", "model"],
                        tolerance, "cmplid")


def complaint_matches(families: DataFrame, valid_rec: DataFrame, current: DataFrame, tolerance: int = 2) -> DataFrame:
    """Every pair of a recall and a complaint of one family, per question, with the question's number of pairs.

    ``gap`` is the recall's model year less the complaint's.
    """
    matches = family_matches(families, valid_rec, current, tolerance)
    return (matches.pairs().join(matches.counts(["query_id"]), "query_id")
            .select("query_id", "campaign_no", "cmplid", "make", "model", (F.col("year") - F.col("met")).cast("int").alias("gap"), "n_pairs"))


def match_complaints_to_recalls(spark: SparkSession, tables_dir: str, tolerance: int = 2, k: int = 200) -> DataFrame:
    """For the vehicle families behind a question's complaint hits, all recalls with the complaints of nearby model years."""
    current = cp.complaint_current(spark, tables_dir)
    families = hit_families(complaint_hits(spark, tables_dir, k), current)
    return complaint_matches(families, rc.valid_recalls(spark, tables_dir), current, tolerance)


# Reference SQL: every (action, campaign) pair sharing a make or a model; the first 1000 by key.
INVESTIGATION_CANDIDATES_SQL = f"""
WITH i AS ({inv.INGEST_INVESTIGATIONS_SQL}),
r AS ({rc.INGEST_RECALLS_SQL}),
p AS (SELECT DISTINCT i.action_no, r.campaign_no, 1 AS m, 0 AS d FROM i JOIN r ON i.make = r.make
      UNION ALL
      SELECT DISTINCT i.action_no, r.campaign_no, 0 AS m, 1 AS d FROM i JOIN r ON i.model = r.model),
g AS (SELECT action_no, campaign_no, max(m) AS m, max(d) AS d FROM p GROUP BY action_no, campaign_no)
SELECT action_no, campaign_no,
       CASE WHEN m = 1 AND d = 1 THEN 'both' WHEN m = 1 THEN 'make' ELSE 'model' END AS by,
       (SELECT count(*) FROM g) AS n_pairs
FROM g ORDER BY action_no, campaign_no LIMIT 1000"""


def candidates(valid_inv: DataFrame, valid_rec: DataFrame, limit: int = 1000) -> DataFrame:
    """(action, campaign) pairs sharing a make or a model, with the count of all such pairs.

    A campaign has one make and one model, so an action's pair count is
    (campaigns of its makes) + (campaigns of its models) - (campaigns matching
    both), each a sum of per-key campaign counts; no pair is formed to count.
    The "both" term joins on model, which nearly always names one make, so it
    stays linear even when one make holds a large share of all rows. Pairs are
    formed only for the first actions (by action_no) that reach ``limit``.
    """
    makes = valid_inv.select("action_no", "make").dropna().distinct()
    models = valid_inv.select("action_no", "model").dropna().distinct()
    rec = valid_rec.select("campaign_no", "make", "model")
    make_n = rec.filter(F.col("make").isNotNull()).groupBy("make").agg(F.count(F.lit(1)).alias("c"))
    model_n = rec.filter(F.col("model").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("c"))
    combo_n = rec.dropna(subset=["make", "model"]).groupBy("make", "model").agg(F.count(F.lit(1)).alias("c"))
    by_make = makes.join(make_n, "make").groupBy("action_no").agg(F.sum("c").alias("a"))
    by_model = models.join(model_n, "model").groupBy("action_no").agg(F.sum("c").alias("b"))
    by_both = (models.join(combo_n, "model").join(makes, ["action_no", "make"], "left_semi")
               .groupBy("action_no").agg(F.sum("c").alias("ab")))
    per_action = (by_make.join(by_model, "action_no", "full").join(by_both, "action_no", "left")
                  .select("action_no", (F.coalesce("a", F.lit(0)) + F.coalesce("b", F.lit(0))
                                        - F.coalesce("ab", F.lit(0))).alias("c"))
                  .filter(F.col("c") > 0))
    n = per_action.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n_pairs")).withColumn("__k", F.lit(1))
    # each action left holds at least one pair, so the first ``limit`` actions suffice (a bounded window)
    first = top_k(per_action, limit, [F.col("action_no")])
    before = F.sum("c").over(Window.partitionBy("__k").orderBy("action_no")
                             .rowsBetween(Window.unboundedPreceding, -1))
    chosen = (first.withColumn("__k", F.lit(1)).withColumn("before", F.coalesce(before, F.lit(0)))
              .filter(F.col("before") < limit).select("action_no"))
    head = candidate_pairs(valid_inv.join(chosen, "action_no", "left_semi"), valid_rec)
    head = head.orderBy("action_no", "campaign_no").limit(limit).withColumn("__k", F.lit(1))
    return head.join(n, "__k").drop("__k")


def candidate_pairs(valid_inv: DataFrame, valid_rec: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Every (action, campaign) pair sharing a make or a model, with ``by``; restrict ``valid_inv`` first.

    Columns named in ``within``, such as a question, are in both tables and must be equal too. A campaign has
    one make and one model, so it meets an action once by make, and by model only if its make isn't the
    action's: no pair comes twice and none has to be compared with others.
    """
    keys = within or []
    vehicles = valid_inv.groupBy(*keys, "action_no").agg(F.collect_set("make").alias("makes"), F.collect_set("model").alias("models"))
    rec = valid_rec.select(*keys, "campaign_no", "make", "model")
    shares = lambda held, value: F.coalesce(F.array_contains(held, F.col(value)), F.lit(False))
    by_make = vehicles.withColumn("make", F.explode("makes")).join(rec, [*keys, "make"]).select(
        *keys, "action_no", "campaign_no", F.when(shares("models", "model"), "both").otherwise("make").alias("by"))
    by_model = vehicles.withColumn("model", F.explode("models")).join(rec, [*keys, "model"]).filter(~shares("makes", "make")).select(
        *keys, "action_no", "campaign_no", F.lit("model").alias("by"))
    return by_make.unionByName(by_model)


def investigation_candidates(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    return candidates(inv.valid_investigations(spark, tables_dir), rc.valid_recalls(spark, tables_dir), limit)
