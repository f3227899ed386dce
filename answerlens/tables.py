"""Typed entity tables of one staged dump folder, built once per use.

``DumpTables`` hands out the typed scans of a folder of dump tables. Posts
feed both sides of the answer-to-question join, so their narrow projection
(the body reduced to a word count) is parsed once and persisted; persisted
blocks lost with an executor are recomputed from the scan. The other scans
are read once per plan and are not persisted.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from answerlens.operators import answers as answer_ops
from answerlens.operators.features import answer_side, attach_profiles, user_profiles
from answerlens.schemas import ACCEPTANCE, ENTITIES, FeatureSpec, Field
from answerlens.site_tables import read_sites
from answerlens.sources import dumps

class DumpTables:
    """Typed entity tables, either parsed from raw dump lines in ``tables_dir``
    or, with ``typed_dir``, read from a typed store written by the extraction
    job (one Parquet table per entity, partitioned by site_id).

    ``sites`` restricts every raw read to the listed sites; ``reader``, a
    function of the entity name, replaces both sources. ``spec`` says which
    votes and badges the feature table counts; ``index`` which dumps are
    read, by default each site's current ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        persist: bool = True,
        typed_dir: str | None = None,
        sites: DataFrame | None = None,
        reader=None,
        spec: FeatureSpec = ACCEPTANCE,
        index: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.typed_dir = typed_dir
        self.sites = sites
        self.reader = reader
        self.spec = spec
        self.persist = persist and typed_dir is None and reader is None
        self._memo: dict[str, DataFrame] = {}
        self._index = index

    def index(self) -> DataFrame:
        """Current dump of every site and entity, computed once for all scans."""
        if self._index is None:
            self._index = dumps.current_dump_index(self.spark, self.tables_dir)
        return self._index

    def _read(self, entity: str) -> DataFrame:
        if self.reader is not None:
            return self.reader(entity)
        if self.typed_dir is not None:
            return read_typed(self.spark, self.typed_dir, entity)
        return dumps.scan_entity(self.spark, self.tables_dir, entity, self.sites, self.index())

    def _keep(self, key: str, build, persist: bool = False) -> DataFrame:
        if key not in self._memo:
            df = build()
            if persist and self.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._memo[key] = df
        return self._memo[key]

    def scan(self, entity: str) -> DataFrame:
        return self._keep(entity, lambda: self._read(entity))

    def scan_with(self, entity: str, *more: Field) -> DataFrame:
        """Typed rows of an entity in the raw dumps with further attributes, such as dates or the other end of a link."""
        return dumps.scan_entity(self.spark, self.tables_dir, entity, self.sites, self.index(), more)

    @property
    def posts(self) -> DataFrame:
        return self.scan("post")

    @property
    def users(self) -> DataFrame:
        return self.scan("user")

    @property
    def comments(self) -> DataFrame:
        return self.scan("comment")

    @property
    def votes(self) -> DataFrame:
        return self.scan("vote")

    @property
    def badges(self) -> DataFrame:
        return self.scan("badge")

    @property
    def links(self) -> DataFrame:
        return self.scan("postlink")

    def post_facts(self) -> DataFrame:
        """Answers and questions, body reduced to a word count; parsed once."""
        return self._keep("post_facts", lambda: answer_ops.post_facts(self._read("post")), persist=True)

    def answers(self) -> DataFrame:
        return answer_ops.answer_rows(self.post_facts())

    def open_questions(self) -> DataFrame:
        return answer_ops.open_questions(self.post_facts())

    def answers_with_question(self) -> DataFrame:
        return answer_ops.answers_with_question(self.answers(), self.open_questions(), self.spec.carried)

    def user_profiles(self) -> DataFrame:
        return user_profiles(self.users, self.badges, self.spec)

    def answer_side(self) -> DataFrame:
        return answer_side(self.answers_with_question(), self.comments, self.links, self.votes, self.spec)

    def answer_features(self) -> DataFrame:
        """The feature table of every site."""
        return attach_profiles(self.answer_side(), self.user_profiles(), self.spec)


def typed_path(typed_dir: str, entity: str) -> str:
    return os.path.join(typed_dir, entity)


def read_typed(spark: SparkSession, typed_dir: str, entity: str) -> DataFrame:
    """Valid rows of a typed entity table written by the extraction job,
    columns in scan order; the status partition prunes the quarantine."""
    spec = ENTITIES[entity]
    return (
        read_sites(spark, typed_path(typed_dir, entity), dumps.typed_schema(spec) + ", status string")
        .where("status = 'valid'")
        .select("site_id", "line_no", *spec.columns)
    )
