"""One warehouse state, built from a folder of raw tables.

``Warehouse(spark, base)`` exposes every staging, detail and mart table as a
property. A table is built the first time it is asked for, written once as
Parquet under a fresh folder of the shared ``spark.checkpoint.dir`` and read
back, exactly as the layered warehouse persists its layers. Later tables
read that copy, so each layer is computed once per run, every plan stays
short (lineage is cut at each layer), and a lost executor only recomputes
work since the last written layer. ``store=None`` keeps everything as
unwritten plans instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import as_rejected
from ..session import run_folder
from . import detail as D
from . import marts as M
from . import staging as S
from .schemas import raw


_AUTO = "auto"


STAGING, DETAIL, MARTS = "staging", "detail", "marts"


class Warehouse:
    """Tables of one warehouse state.

    ``persist`` names the layers written to ``store``: by default only
    staging, where the JSON parsing and history work happen; detail and
    marts stay plans over the written staging tables unless a refresh job
    asks for them too.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        min_id: int = 7290,
        store: str | None = _AUTO,
        persist: tuple[str, ...] = (STAGING,),
        given: dict[str, DataFrame] | None = None,
        max_id: int = 7256,
    ):
        self.spark = spark
        self.base = base
        self.min_id, self.max_id = min_id, max_id
        self.store = run_folder(spark, "warehouse") if store == _AUTO else store
        self.persist = persist
        self.written: dict[str, str] = {}
        # staging tables already built elsewhere (e.g. committed by a job)
        self.given = dict(given or {})

    def raw(self, name: str) -> DataFrame:
        return raw(self.spark, self.base, name)

    def keep(self, name: str, df: DataFrame, layer: str = STAGING) -> DataFrame:
        """Write ``df`` as table ``name`` of this run (if its layer is
        persisted) and return the written copy."""
        if self.store is None or layer not in self.persist:
            return df
        path = f"{self.store}/{layer}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.written[name] = path
        return self.spark.read.parquet(path)

    def set_aside(self, name: str, rejected: DataFrame) -> None:
        """Write the rows that table ``name`` rejected, with the reason."""
        as_rejected(rejected, name).write.mode("errorifexists").parquet(f"{self.store}/quarantine/{name}")

    def quarantine(self) -> DataFrame:
        """All rows set aside in this run: ``table``, ``reason`` and ``record`` (the row as JSON)."""
        return self.spark.read.parquet(f"{self.store}/quarantine/*")

    def work(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result that several steps read (when this
        warehouse writes anything at all)."""
        return self.keep(f"work_{name}", df, STAGING)

    def _staged(self, name: str, build) -> S.Staged:
        if name in self.given:
            rows = self.given[name]
            return S.Staged(rows, rows.where(F.lit(False)))
        staged = build()
        return S.Staged(self.keep(name, staged.rows), staged.quarantine)

    def _built(self, name: str, built: D.Built) -> D.Built:
        return D.Built(self.keep(name, built.rows, DETAIL), built.violations)

    # ------------------------------------------------------------ staging
    @cached_property
    def plan_documents(self) -> S.Staged:
        return self._staged("plan_documents", lambda: S.stage_plan_documents(self.raw("plan_docs")))

    @cached_property
    def current_plan_documents(self) -> DataFrame:
        return S.current(self.plan_documents.rows)

    @cached_property
    def unit_courses(self) -> S.Staged:
        return self._staged(
            "unit_courses", lambda: S.stage_unit_courses(self.raw("unit_courses"), cut=self.work)
        )

    @cached_property
    def current_unit_courses(self) -> DataFrame:
        return S.current(self.unit_courses.rows)

    @cached_property
    def plan_details(self) -> S.Staged:
        return self._staged("plan_details", lambda: S.stage_plan_details(self.raw("plan_detail_responses"), self.min_id))

    @cached_property
    def plan_descriptions(self) -> S.Staged:
        return self._staged("plan_descriptions", lambda: S.stage_plan_descriptions(self.raw("plan_files"), self.raw("plan_docs")))

    @cached_property
    def markup(self) -> S.Staged:
        return self._staged("markup", lambda: S.stage_markup(self.raw("markup_responses")))

    @cached_property
    def course_details(self) -> S.Staged:
        return self._staged("course_details", lambda: S.stage_course_details(self.raw("course_detail_responses")))

    @cached_property
    def courses_by_year(self) -> S.Staged:
        return self._staged(
            "courses_by_year",
            lambda: S.stage_courses_by_year(self.raw("by_year_responses"), self.raw("plan_docs"), self.raw("plan_files"), self.max_id),
        )

    @cached_property
    def plan_blocks(self) -> S.Staged:
        return self._staged("plan_blocks", lambda: S.stage_plan_blocks(self.raw("plan_files")))

    @cached_property
    def online_courses(self) -> S.Staged:
        return self._staged("online_courses", lambda: S.stage_online_courses(self.raw("online_course_pages")))

    @cached_property
    def practices(self) -> S.Staged:
        return self._staged("practices", lambda: S.stage_practices(self.raw("practices")))

    @cached_property
    def evaluation_tools(self) -> DataFrame:
        if "evaluation_tools" in self.given:
            return self.given["evaluation_tools"]
        return self.keep("evaluation_tools", S.stage_evaluation_tools(self.raw("assessments")))

    @cached_property
    def course_changes(self) -> DataFrame:
        if "course_changes" in self.given:
            return self.given["course_changes"]
        return self.keep("course_changes", S.stage_course_changes(self.raw("plan_docs")))

    # ------------------------------------------------------------ parsed once
    # Flattened JSON of the current staging rows, written once so that every
    # detail table and report reads typed columns instead of parsing again.
    @cached_property
    def course_elements(self) -> DataFrame:
        return self.keep(
            "course_elements", S.course_elements(self.current_plan_documents, ["id", "update_ts"])
        )

    @cached_property
    def unit_objects(self) -> DataFrame:
        return self.keep("unit_objects", D.unit_course_objects(self.current_unit_courses).drop("_doc"))

    @cached_property
    def editor_elements(self) -> DataFrame:
        return self.keep("editor_elements", D.editor_elements(self.current_unit_courses))

    # ------------------------------------------------------------ detail
    @cached_property
    def directions(self) -> D.Built:
        return self._built("directions", D.build_directions(self.plan_descriptions.rows))

    @cached_property
    def levels(self) -> DataFrame:
        return self.keep("levels", D.build_levels(self.plan_descriptions.rows), DETAIL)

    @cached_property
    def editors(self) -> D.Built:
        return self._built("editors", D.build_editors(self.editor_elements))

    @cached_property
    def states(self) -> D.Built:
        return self._built("states", D.build_states(self.course_elements))

    @cached_property
    def units(self) -> DataFrame:
        return self.keep("units", D.build_units(self.current_unit_courses, self.plan_descriptions.rows), DETAIL)

    @cached_property
    def plans(self) -> DataFrame:
        return self.keep("plans", D.build_plans(S.current(self.plan_details.rows)), DETAIL)

    @cached_property
    def courses(self) -> DataFrame:
        return self.keep("courses", D.build_courses(self.course_elements, self.unit_objects, self.states.rows), DETAIL)

    @cached_property
    def course_editors(self) -> DataFrame:
        return self.keep("course_editors", D.build_course_editors(self.editor_elements), DETAIL)

    @cached_property
    def course_plans(self) -> DataFrame:
        return self.keep("course_plans", D.build_course_plans(self.current_plan_documents), DETAIL)

    @cached_property
    def markup_detail(self) -> D.Built:
        return self._built("markup_detail", D.build_markup(self.markup.rows))

    @cached_property
    def online_course_topics(self) -> DataFrame:
        return self.keep("online_course_topics", D.build_online_courses(S.current(self.online_courses.rows)), DETAIL)

    # ------------------------------------------------------------ marts
    @cached_property
    def mart_plans(self) -> DataFrame:
        return self.keep("mart_plans", M.mart_plans(self.plans), MARTS)

    @cached_property
    def mart_courses(self) -> DataFrame:
        return self.keep("mart_courses", M.mart_courses(self.courses, self.units, self.states.rows), MARTS)

    @cached_property
    def mart_course_editors(self) -> DataFrame:
        return self.keep("mart_course_editors", M.mart_course_editors(self.course_editors, self.editors.rows), MARTS)
