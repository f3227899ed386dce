"""Named queries over a folder of staged dump tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds the
dump line tables (``post_rows.parquet``, ``user_rows.parquet``, ...,
``archive_listing.parquet``). Each returns a lazy DataFrame; nothing is
collected to the driver. The functions are thin: they load what they need
through ``DumpTables`` and call the operators, which hold the logic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.operators import aggregates as agg
from answerlens.operators import changes
from answerlens.operators import answers as answer_ops
from answerlens.operators import features as feat
from answerlens.operators import duplicates, grouped_models, holdout, importance, model, posting_time, rankings, stored
from answerlens.plans import answer_updates
from answerlens.sources import  dumps
from answerlens.schemas import FeatureSpec
from answerlens.storage import new_work_dir, stable
from answerlens.tables import DumpTables


def _tables(spark: SparkSession, tables_dir: str) -> DumpTables:
    return DumpTables(spark, tables_dir)


# Typed scans and dump bookkeeping.

def scan_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_dump_rows(spark, tables_dir)


def scan_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_posts(spark, tables_dir)


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_users(spark, tables_dir)


def scan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_comments(spark, tables_dir)


def scan_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_votes(spark, tables_dir)


def scan_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_badges(spark, tables_dir)


def scan_post_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.scan_post_links(spark, tables_dir)


def rejected_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.rejected_dump_rows(spark, tables_dir)


def dump_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.dump_validation_summary(spark, tables_dir)


def latest_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.latest_dumps(spark, tables_dir)


def dump_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.dump_changes(spark, tables_dir)


# Answers, questions and per-post tables.

def answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_ops.answers(dumps.scan_posts(spark, tables_dir))


def open_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_ops.open_questions(dumps.scan_posts(spark, tables_dir))


def answers_with_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).answers_with_question()


def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return answer_ops.orphan_answers(answer_ops.answers(t.posts), answer_ops.open_questions(t.posts), t.posts)


def comment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.comment_scores(dumps.scan_comments(spark, tables_dir))


def link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.link_counts(dumps.scan_post_links(spark, tables_dir))


def vote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.vote_counts(dumps.scan_votes(spark, tables_dir))


def post_vote_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.post_vote_profile(dumps.scan_votes(spark, tables_dir))


def selected_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.selected_badges(dumps.scan_badges(spark, tables_dir))


def badge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.badge_counts(dumps.scan_badges(spark, tables_dir))


def vote_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.vote_type_distribution(dumps.scan_votes(spark, tables_dir))


# The feature table and its steps.

def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).user_profiles()


def answers_with_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feat.answers_with_comments(t.answers_with_question(), t.comments)


def answers_with_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return feat.answers_with_links(feat.answers_with_comments(t.answers_with_question(), t.comments), t.links)


def answers_with_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).answer_side()


def answer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).answer_features()


def preview_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.preview_features(answer_features(spark, tables_dir))


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.model_input(answer_features(spark, tables_dir))


def largest_site(features: DataFrame) -> str | None:
    """The site with the most feature rows (ties by site_id): one scalar."""
    row = (
        features.groupBy("site_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("site_id"))
        .select("site_id")
        .first()
    )
    return None if row is None else row[0]


def site_answer_features(spark: SparkSession, tables_dir: str, site: str | None = None) -> DataFrame:
    """The feature rows of one site, by default the largest; other sites' lines are not parsed for it."""
    if site is None:
        site = largest_site(answer_features(spark, tables_dir)) or ""
    only = spark.createDataFrame([(site,)], "site_id string")
    return feat.site_answer_features(DumpTables(spark, tables_dir, sites=only).answer_features(), site)


# Reports.


# The acceptance model.

def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared model rows with their lineage cut: the fit and the metrics read
    them many times, and a lost executor must not recompute the feature joins."""
    return stable(model.prepared(model_input(spark, tables_dir)))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.feature_vectors(model_input(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.train_test_split(model_input(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.scaled_features(_model_rows(spark, tables_dir))


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.scaler_statistics(_model_rows(spark, tables_dir))


def _fitted(spark: SparkSession, tables_dir: str):
    rows = _model_rows(spark, tables_dir)
    return rows, model.fit_acceptance_model(rows)


def train_acceptance_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fits the model, saves it for scoring, returns its eleven coefficients."""
    _, fitted = _fitted(spark, tables_dir)
    fitted.write().save(model_dir or new_work_dir(spark, "acceptance-model"))
    return model.model_coefficients(spark, fitted)


def score_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, fitted = _fitted(spark, tables_dir)
    return model.score_answers(fitted, rows)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.feature_correlation(scaled_features(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.roc_auc(score_answers(spark, tables_dir), bins=0)


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.roc_auc(score_answers(spark, tables_dir), bins=1000)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.confusion_counts(score_answers(spark, tables_dir))


def model_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole modelling run: saves the fitted model and writes the report table."""
    out_dir = out_dir or new_work_dir(spark, "model-report")
    rows, fitted = _fitted(spark, tables_dir)
    fitted.write().save(os.path.join(out_dir, "model"))
    report = model.model_report(spark, rows, fitted)
    report.write.parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def site_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model per site against the pooled one, on each site's test rows."""
    return grouped_models.site_models(_model_rows(spark, tables_dir))


def _dated_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = FeatureSpec(carried=("ParentId", "AnswerCreationDate"))
    return feat.model_input(DumpTables(spark, tables_dir, spec=spec).answer_features())


def holdout_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's test AUC with answers, whole questions or the latest answers held out."""
    return holdout.holdout_comparison(_dated_model_input(spark, tables_dir))


def best_answer_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the accepted answer comes first when ranked by the model, by score or by age."""
    return rankings.best_answer_ranking(_dated_model_input(spark, tables_dir))


def predict_pending_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to questions that still lack an accepted one, most promising first."""
    spec = FeatureSpec(carried=("ParentId",))
    t = DumpTables(spark, tables_dir, spec=spec)
    rows = stable(model.prepared(feat.model_input(t.answer_features()), spec=spec))
    return rankings.pending_answers(rows, t.open_questions())


def input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain each coefficient is, and the AUC without that input."""
    return importance.input_importance(_model_rows(spark, tables_dir))


def site_input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of each model input per site, to see whether sites can share a model."""
    return importance.site_input_profile(model_input(spark, tables_dir))


def features_at_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answer, what was known when it was posted."""
    t = _tables(spark, tables_dir)
    votes, badges = t.scan_with("vote", posting_time.VOTE_DATE), t.scan_with("badge", posting_time.BADGE_DATE)
    return posting_time.features_at_posting(t.post_facts(), t.users, votes, badges)


def posting_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and AUC of a model without hindsight, tested on the latest answers."""
    return posting_time.posting_time_model(features_at_posting(spark, tables_dir))


#: What goes with an upvoted answer: its length and delay, and how experienced its author is.
UPVOTED = FeatureSpec(
    vote_types=((2, "Upvotes"), (3, "Downvotes")),
    badges=("Teacher", "Student", "Editor"),
    inputs=("BodyLength", "TimeSinceCreation", "Reputation", "AboutMeLength", "Teacher", "Student", "Editor"),
    label="Upvotes",
)


def upvoted_answer_model(spark: SparkSession, tables_dir: str, spec: FeatureSpec = UPVOTED) -> DataFrame:
    """Coefficients and test AUC of a model with its own votes, badges, inputs and label."""
    features = DumpTables(spark, tables_dir, spec=spec).answer_features()
    rows = stable(model.prepared(feat.model_input(features), spec=spec))
    fitted = model.fit_acceptance_model(rows, features=spec.input_columns)
    terms = model.model_coefficients(spark, fitted, spec.inputs).withColumnRenamed("coefficient", "value")
    auc = model.roc_auc(model.score_answers(fitted, rows)).select(F.lit("auc").alias("term"), F.col("auc").alias("value"))
    return terms.unionByName(auc)


# The download listing.


# CSV hand-over and the writing jobs.


# Streams over landed dump files.


def answers_from_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best accepted answer among the duplicates of each question without one."""
    t = _tables(spark, tables_dir)
    return duplicates.answers_from_duplicates(t.post_facts(), t.votes, t.scan_with("postlink", *duplicates.LINK_ENDS))


# Data-quality reports on the label inputs.


def update_changed_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies all dumps in order to a feature table kept answer by answer; a second pass changes nothing."""
    out_dir = out_dir or new_work_dir(spark, "answer-updates")
    answer_updates.update_answers(spark, tables_dir, out_dir)
    answer_updates.update_answers(spark, tables_dir, out_dir)
    return answer_updates.read_answers(spark, out_dir)
