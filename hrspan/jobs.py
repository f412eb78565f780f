"""Named queries: one function per query, each taking ``(spark, folder)`` and returning
a lazily evaluated DataFrame over the tables stored in ``folder``.

Each job reads the raw tables, cleans what it needs (see :mod:`hrspan.plans.clean`) and
builds its result in one Spark plan; nothing is collected unless stated.

Functions with ``options`` hand them on to their plan: the reference day (``as_of`` or ``as_of_year``) or the size of a sample or
a top list.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hrspan.plans import analytics as _an
from hrspan.plans import clean as _clean
from hrspan.plans import eda as _eda
from hrspan.plans import export as _exp
from hrspan.plans import mobility as _mob
from hrspan.plans import movements as _mov
from hrspan.plans import overview as _ov
from hrspan.plans import pay as _pay
from hrspan.plans import segmentation as _seg
from hrspan.plans import views as _views
from hrspan.sources import export_text as _X
from hrspan.sources import storage, versions
from hrspan.sources.catalog import Tables, table_path
from hrspan.streaming import histories as _hist
from hrspan.streaming import jobs as _stream


def _ct(spark: SparkSession, folder: str) -> _clean.CleanTables:
    """Clean tables of ``folder``: written once below the shared checkpoint folder (keyed
    by the version of the cleaning rules and a fingerprint of the raw files)."""
    return _clean.StoredCleanTables(Tables(spark, folder), _stored_at(spark, folder, "clean"))


def _stored_at(spark: SparkSession, folder: str, kind: str) -> str:
    """Where results that later queries read are kept; another version of the rules or other raw
    files have another place."""
    return f"{storage.shared_root(spark)}/hrspan/{kind}/v{_clean.RULES_VERSION}-{storage.fingerprint(spark, folder)}"


def _kept(spark: SparkSession, folder: str, kind: str, build) -> DataFrame:
    """The result of ``build()``, written once for these raw files; a write that was stopped starts anew."""
    return storage.kept(spark, _stored_at(spark, folder, kind), build)


def _new_run(spark: SparkSession, folder: str, kind: str) -> str:
    """Where a job writes that computes its tables anew each time."""
    return storage.new_run(_stored_at(spark, folder, kind))


def _place(folder: str) -> str:
    """Short name of a folder, whatever it holds."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]


def _version(spark: SparkSession, folder: str, kind: str, build) -> str:
    """The version of a folder's tables that ``build`` makes from the files there now."""
    source = f"{kind}-v{_clean.RULES_VERSION}-{storage.fingerprint(spark, folder)}"
    return versions.version_from(spark, f"{storage.shared_root(spark)}/hrspan/versions/{_place(folder)}", source, build)


def current_folder(spark: SparkSession, folder: str) -> str:
    """Where the current version of a folder's tables lies: that of the last import or merge, else the folder itself. Every
    function here takes it like any other folder, so that analyses cover what was imported."""
    made = versions.versions(spark, f"{storage.shared_root(spark)}/hrspan/versions/{_place(folder)}")
    return made[-1][1] if made else folder


def _current(spark: SparkSession, folder: str) -> tuple[_clean.CleanTables, DataFrame]:
    """Clean tables and the current employees, whose join is stored beside them: most queries start from it."""
    ct = _ct(spark, folder)
    return ct, _kept(spark, folder, "current", lambda: _views.current_employees(ct))


# ----------------------------------------------------------------------------- cleaning


def clean_employees_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-checked, standardised employees (the key set for orphan removal)."""
    return _ct(spark, folder).employees


def clean_salaries_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean salary history."""
    return _ct(spark, folder).salaries


def clean_titles_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean title history."""
    return _ct(spark, folder).titles


def clean_dept_emp_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean department membership (merged adjacent periods, repaired overlaps)."""
    return _ct(spark, folder).dept_emp


def clean_dept_manager_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean manager assignments."""
    return _ct(spark, folder).dept_manager


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in/out and every rule and repair count of one cleaning run, per table."""
    return _ct(spark, folder).report


def clean_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted periods, uncovered days and employees without records in each clean history."""
    return _clean.history_audit(_ct(spark, folder))


def cleaning_pipeline_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all clean tables and the quality report; rows of each table before and after."""
    ct = _ct(spark, folder)
    written = _exp.row_counts({t: ct.result(t).table for t in _X.TABLE_FIELDS}, "rows_out")
    rows_in = ct.report.where("metric = 'rows_in'").selectExpr("table_name", "value AS rows_in")
    return rows_in.join(written, "table_name")


# ----------------------------------------------------------------------------- snapshots


def current_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee with their open salary, title and department."""
    return _current(spark, folder)[1]


def snapshot_as_of(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Each employee with the salary, title and department valid on 1996-01-01."""
    return _views.snapshot_as_of(_ct(spark, folder), **options)


def latest_salary_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Latest salary row per employee."""
    return _views.latest_salary(_ct(spark, folder))


def latest_dept_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Latest department row per employee."""
    return _views.latest_dept(_ct(spark, folder))


def yearly_salary_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly salary mean, median and count per department of the salary start day."""
    return _views.yearly_salary_by_dept(_ct(spark, folder))


def monthly_headcount_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Department headcount at every month end 1985-01 .. 2002-07."""
    return _views.monthly_headcount_by_dept(_ct(spark, folder))


def employee_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive valid-time segments of salary, title and department per employee."""
    return _views.employee_timeline(_ct(spark, folder))


# ----------------------------------------------------------------------------- overview


def kpi_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Headline figures of current salaries."""
    return _ov.kpi_summary(_current(spark, folder)[1], **options)


def dept_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Current headcount and salary statistics per department."""
    return _ov.dept_distribution(_current(spark, folder)[1])


def salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of current salaries per department."""
    return _ov.salary_distribution(_current(spark, folder)[1])


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Current salaries outside their department's 1.5-IQR fences."""
    return _ov.salary_outliers(_current(spark, folder)[1])


def salary_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly distribution of clean salary rows 1985-2002."""
    return _ov.salary_evolution(_ct(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly salary quantiles from a bounded-memory sketch."""
    return _ov.approx_salary_quantiles(_ct(spark, folder))


def approx_yearly_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct employees with a salary row starting in each year."""
    return _ov.approx_yearly_headcount(Tables(spark, folder).salaries)


def external_benchmark_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Department pay against the external industry reference."""
    ct, cur = _current(spark, folder)
    return _ov.external_benchmark_by_dept(cur, ct.raw.pay_benchmarks)


def external_benchmark_by_function(spark: SparkSession, folder: str) -> DataFrame:
    """Internal vs industry pay per business function."""
    return _ov.external_benchmark_by_function(external_benchmark_by_dept(spark, folder))


def gender_dept_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Male / female current headcount and shares per department."""
    return _ov.gender_dept_ratio(_current(spark, folder)[1])


def gender_pay_by_dept(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Current pay and tenure per department and gender."""
    return _ov.gender_pay_by_dept(_current(spark, folder)[1], **options)


def title_changes_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Average title changes per employee by gender."""
    return _ov.title_changes_by_gender(_ct(spark, folder))


def manager_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Manager assignments and distinct managers per department, with a total row."""
    return _ov.manager_overview(_ct(spark, folder))


def employee_age_tenure(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Age and tenure of every employee at the data date."""
    return _ov.employee_age_tenure(_ct(spark, folder), **options)


def hash_sample_employees(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Deterministic MD5-ordered sample of 5000 current employees."""
    return _ov.hash_sample_employees(_current(spark, folder)[1], **options)


def winsorize_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean salaries clamped to their 1st / 99th percentile. Both bounds and the number of changed
    rows are written beside the clean tables."""
    salaries = _ct(spark, folder).salaries
    bounds = _ov.winsorize_bounds(salaries)
    report = _stored_at(spark, folder, "winsorize-report")
    storage.kept_at(spark, report, lambda path: storage.write_json(_ov.winsorize_report(salaries, bounds), path))
    return _ov.winsorize_salaries(salaries, bounds)


# ----------------------------------------------------------------------------- mobility


def title_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every title change per employee with the years it took."""
    return _mob.title_transitions(_ct(spark, folder))


def title_transition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of years per title path seen at least three times."""
    return _mob.title_transition_stats(title_transitions(spark, folder))


def fastest_title_paths(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The thirty title paths with the shortest median time."""
    return _mob.fastest_title_paths(title_transition_stats(spark, folder), **options)


def title_sankey_links(spark: SparkSession, folder: str) -> DataFrame:
    """First-title to last-title flows."""
    return _mob.title_sankey_links(_ct(spark, folder))


def title_sankey_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Node labels of the title flow diagram."""
    return _mob.title_sankey_nodes(title_sankey_links(spark, folder))


def retention_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Department / title changes and mobility category per current employee."""
    ct, cur = _current(spark, folder)
    return _mob.retention_categories(cur, ct)


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, share, pay and changes per mobility category."""
    return _mob.retention_summary(retention_categories(spark, folder))


def department_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Left / stable / mobile employees per latest department."""
    ct = _ct(spark, folder)
    return _mob.department_stability(_views.latest_dept(ct), _views.latest_salary(ct), ct)


# ----------------------------------------------------------------------------- exploratory report


def _raw_quality_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {"employees": t.employees, "salaries": t.salaries, "titles": t.titles, "dept_emp": t.dept_emp}


def eda_table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every clean table and their total."""
    return _eda.table_overview(_ct(spark, folder))


def eda_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department listing with the department count."""
    return _eda.departments_listing(_ct(spark, folder))


def eda_employee_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Basic employee figures as (metric, value)."""
    return _eda.employee_basics(_ct(spark, folder))


def eda_salary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Moments and percentiles of all clean salary rows."""
    return _eda.salary_statistics(_ct(spark, folder))


def eda_salary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly salary table 1985-2002."""
    return _eda.salary_by_year(_ct(spark, folder))


def eda_title_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows per exact title text."""
    return _eda.title_distribution(_ct(spark, folder))


def eda_change_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Employees by number of title / department changes."""
    return _eda.change_buckets(_ct(spark, folder))


def eda_current_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Current headcount and pay per title."""
    return _eda.current_by_title(_current(spark, folder)[1])


def eda_current_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Current headcount and pay per gender."""
    return _eda.current_by_gender(_current(spark, folder)[1])


def eda_tenure_age_bins(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Current employees by five-year tenure band."""
    ct, cur = _current(spark, folder)
    return _eda.tenure_age_bins(ct, cur, **options)


def eda_correlation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Correlations among tenure, age and salary of current employees."""
    ct, cur = _current(spark, folder)
    return _eda.correlation(ct, cur, **options)


def eda_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, null cells and repeated rows of the raw tables."""
    return _eda.data_quality(_raw_quality_tables(spark, folder))


def eda_key_findings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Headline findings of the exploratory report."""
    ct, cur = _current(spark, folder)
    return _eda.key_findings(ct, _raw_quality_tables(spark, folder), current=cur, **options)


def eda_report_run(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The whole exploratory report as (section, item, value)."""
    ct, cur = _current(spark, folder)
    return _eda.report_run(ct, _raw_quality_tables(spark, folder), current=cur, **options)


# ----------------------------------------------------------------------------- statistics


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of salary, tenure, age and gender."""
    return _an.pearson_matrix(_current(spark, folder)[1])


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman matrix of salary, tenure, age and gender."""
    return _an.spearman_matrix(_current(spark, folder)[1])


def partial_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Partial correlations of the four variables."""
    return _an.partial_correlation_matrix(_current(spark, folder)[1])


def mutual_information_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Binned mutual information of the four variables."""
    return _an.mutual_information_matrix(_current(spark, folder)[1])


def tenure_salary_regression(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Regression of current salary on tenure."""
    return _an.tenure_salary_regression(_current(spark, folder)[1], **options)


def regression_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted line and confidence band of the tenure-salary regression."""
    return _an.regression_curves(tenure_salary_regression(spark, folder))


def department_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity and distance between department profiles."""
    return _an.department_similarity(_current(spark, folder)[1])


def adjusted_gender_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Pay gap between men and women, raw and at equal department, title, tenure and age."""
    return _an.adjusted_gender_pay_gap(_current(spark, folder)[1])


def employee_salary_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Salary growth slope per qualifying current employee."""
    ct, cur = _current(spark, folder)
    return _an.employee_salary_growth(ct, cur)


def salary_growth_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median growth slope per department."""
    return _an.growth_by(employee_salary_growth(spark, folder), "dept_name")


def salary_growth_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median growth slope per title."""
    return _an.growth_by(employee_salary_growth(spark, folder), "title")


def growth_curves(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Salary-by-years points of fifty MD5-sampled qualifying employees."""
    ct, cur = _current(spark, folder)
    return _an.growth_curves(ct, cur, **options)


def salary_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear, quadratic and cubic trends of yearly mean salary."""
    return _an.salary_trend_forecast(_ct(spark, folder))


def forecast_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test errors of the three trend models and the best one."""
    return _an.forecast_model_metrics(salary_trend_forecast(spark, folder))


def _dept_forecast_full(spark: SparkSession, folder: str) -> DataFrame:
    return _an.dept_forecast(_views.yearly_salary_by_dept(_ct(spark, folder)))


def dept_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of yearly department pay and its predictions."""
    return _dept_forecast_full(spark, folder).select("dept_name", "year", "actual", "prediction")


def dept_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Slope and test errors of each department's trend."""
    return _an.dept_forecast_metrics(_dept_forecast_full(spark, folder))


# ----------------------------------------------------------------------------- export ingestion


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).export_lines


def export_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct data tuples of the SQL export with their first occurrence, written as the raw snapshot;
    malformed lines are counted per file beside it."""
    write = lambda place: _exp.write_raw_snapshot(_lines(spark, folder), place)
    path = storage.kept_at(spark, _stored_at(spark, folder, "export-raw"), write)
    _kept(spark, folder, "export-malformed", lambda: _X.malformed_lines(_lines(spark, folder)))
    return _exp.read_raw_snapshot(spark, path)


def export_employees_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed and standardised employee tuples of the export."""
    return _exp.employees_typed(_lines(spark, folder))


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that cannot be parsed or typed, with the reason, written to a table of their own."""
    return _kept(spark, folder, "export-quarantine", lambda: _X.quarantine(_lines(spark, folder)))


def export_salaries_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Export salary history with later lines replacing earlier ones, written as a table."""
    return _kept(spark, folder, "export-salaries", lambda: _X.salaries_upsert(_lines(spark, folder)))


def salary_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries table with the export's salary rows upserted. It becomes the current version of the stored tables
    when it is complete; :func:`current_folder` tells where that lies."""
    def build(path: str) -> str:
        _exp.merge_salaries(spark, Tables(spark, folder), export_salaries_upsert(spark, folder), f"{path}/tables")
        return f"{path}/tables"

    return Tables(spark, _version(spark, folder, "salaries", build)).salaries


def export_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tuple lines, malformed lines, distinct rows and files per export table."""
    return _X.table_counts(_lines(spark, folder))


def export_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Whole export job written below the shared checkpoint folder; returns its report."""
    return _exp.run_export_etl(spark, _lines(spark, folder), _new_run(spark, folder, "export-etl"))


def _imported(spark: SparkSession, folder: str) -> str:
    """Folder of the stored tables with the export imported, a new version of them."""
    def build(path: str) -> str:
        _exp.import_batch(spark, Tables(spark, folder), _lines(spark, folder), path, lambda tables: _ct(spark, tables))
        return f"{path}/combined"

    return _version(spark, folder, "import", build)


def export_batch_import_run(spark: SparkSession, folder: str) -> DataFrame:
    """Import the export into the stored tables and clean them together; rows of each table. The tables become the current
    version of the folder's (see :func:`current_folder`)."""
    return spark.read.parquet(f"{_imported(spark, folder).rsplit('/', 1)[0]}/counts")


def versions_compare(spark: SparkSession, folder: str) -> DataFrame:
    """What importing the export changes in the stored tables: rows added, removed and changed in each."""
    return _exp.compare_versions(Tables(spark, folder), Tables(spark, _imported(spark, folder)))


def import_impact_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and mean pay per department before and after the export is imported."""
    return _pay.impact_by_dept(_current(spark, folder)[1], _current(spark, _imported(spark, folder))[1])


# ----------------------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, folder: str, table: str, name: str) -> tuple[str, str, str]:
    source = table_path(folder, table)
    # Progress belongs to the source's place, not to the files there now: new ones are read next time.
    base = f"{storage.shared_root(spark)}/hrspan/streams/{name}/{_place(source)}"
    return source, f"{base}/table", f"{base}/checkpoint"


def stream_clean_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Clean salary, title and department histories, kept by restartable streams over the raw tables."""
    base = f"{storage.shared_root(spark)}/hrspan/streams/clean_histories/{_place(folder)}"
    sources = {table: table_path(folder, table) for table in _hist.TABLES}
    return _hist.clean_histories_stream(spark, sources, _ct(spark, folder).employees, base)


def stream_latest_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Latest positive salary per employee, kept by a restartable stream over salaries."""
    src, table, ckpt = _stream_paths(spark, folder, "salaries", "latest_salary")
    return _stream.latest_salary_stream(spark, src, table, ckpt)


def stream_yearly_salary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running yearly salary count, sum and mean, kept by a restartable stream."""
    src, table, ckpt = _stream_paths(spark, folder, "salaries", "yearly_salary_totals")
    return _stream.yearly_salary_totals_stream(spark, src, table, ckpt)


def stream_export_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct export tuples kept by a restartable stream over export lines."""
    src, table, ckpt = _stream_paths(spark, folder, "export_lines", "export_parse")
    return _stream.export_parse_stream(spark, src, table, ckpt)


# ----------------------------------------------------------------------------- segmentation


def employee_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised numeric and one-hot features of current employees."""
    return _seg.employee_features(_current(spark, folder)[1])[0]


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments of current employees, named by pay level.

    The segmentation is written once per raw folder, so profiles, search and the report describe
    exactly the rows returned here."""
    return _kept(spark, folder, "segments", lambda: _seg.kmeans_segments(_current(spark, folder)[1]))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pay, tenure, age and size per segment."""
    return _seg.segment_profiles(kmeans_segments(spark, folder))


def segment_search(spark: SparkSession, folder: str, q: str = "engineer") -> DataFrame:
    """Segments matching a search text in their name, departments or titles."""
    return _seg.segment_search(kmeans_segments(spark, folder), q)


def silhouette_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of k-means partitions for k = 2..5."""
    return _seg.silhouette_by_k(_current(spark, folder)[1])


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees on the first two principal components."""
    return _seg.pca_projection(_current(spark, folder)[1])[0]


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Explained-variance share of the first two principal components."""
    return _seg.pca_projection(_current(spark, folder)[1])[1]


def ward_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Ward tree of all current employees over at most 300 groups of like ones, cut into four clusters."""
    return _seg.ward_hierarchy(_current(spark, folder)[1])


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact density-based clusters of current employees (radius 2.5, ten points)."""
    return _seg.density_clusters(_current(spark, folder)[1])


def clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole segmentation job as one (part, item, value) frame."""
    return _seg.clustering_report(_current(spark, folder)[1], kmeans_segments(spark, folder))


# ----------------------------------------------------------------------------- standalone operators


def standardize_employee_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee row with standard names ('Unknown' when blank) and M/F/U gender."""
    return _clean.standardized_names(Tables(spark, folder).employees)


def merge_periods_to_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Same-department periods merged until nothing changes."""
    return _clean.dept_periods_to_fixpoint(Tables(spark, folder).dept_emp)


# ----------------------------------------------------------------------------- movements


def salary_changes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Number and median amount of pay changes per year."""
    return _mov.salary_changes_by_year(_ct(spark, folder))


def dept_transfer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between departments per year."""
    return _mov.dept_transfer_flows(_ct(spark, folder))


def manager_tenure(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Length of manager assignments and of gaps without one, of departments and units."""
    raw = Tables(spark, folder)
    return _mov.manager_tenure(raw.dept_manager.unionByName(raw.unit_managers), _ct(spark, folder).employees, **options)


def headcount_balance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly headcount account per department."""
    return _mov.headcount_balance_by_year(_ct(spark, folder))


def hire_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each hire year's employees still there after one, two and more years."""
    return _mov.hire_cohort_retention(_ct(spark, folder))


def real_salary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly average pay beside the price index and in money of 1985."""
    return _mov.real_salary_by_year(_ct(spark, folder))


def eda_tenure_age_statistics(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Mean, median, range and spread of tenure and age of current employees."""
    return _eda.tenure_age_statistics(*_current(spark, folder), **options)


def cluster_points_by_dept(spark: SparkSession, folder: str, dept: str = "Platform Engineering") -> DataFrame:
    """Points of the three-dimensional segment chart for one department, or for ``all``."""
    return _seg.points_of_dept(kmeans_segments(spark, folder), dept)


def ward_flat_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four clusters of the current workforce's department and title groups."""
    return _seg.ward_flat_clusters(_current(spark, folder)[1], _stored_at(spark, folder, "ward-merges"))


# ----------------------------------------------------------------------------- pay


def pay_compression(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Pay gap between recent hires and long-serving employees per title."""
    return _pay.pay_compression(_current(spark, folder)[1], **options)


def payroll_cost_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Paid days and payroll per year and department."""
    return _pay.payroll_cost_by_year(_ct(spark, folder))


def pay_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Parts of raises, newcomers and leavers in the yearly change of mean pay."""
    return _pay.pay_growth_drivers(_ct(spark, folder))


def title_waiting_time(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Share of employees who still have their first title after each number of years."""
    return _pay.title_waiting_time(_ct(spark, folder), **options)


def leave_risk(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Probability that each current employee leaves within a year."""
    return _pay.leave_risk(_ct(spark, folder), **options)


# ----------------------------------------------------------------------------- dashboard

#: What the dashboard shows, one table each.
DASHBOARD = (
    kpi_summary, dept_distribution, yearly_salary_by_dept, salary_distribution, salary_outliers, salary_evolution,
    salary_growth_by_dept, salary_growth_by_title, growth_curves, external_benchmark_by_dept,
    external_benchmark_by_function, kmeans_segments, segment_profiles, density_clusters, pca_projection,
    pca_explained_variance, salary_trend_forecast, forecast_model_metrics, pearson_matrix, spearman_matrix,
    partial_correlation_matrix, tenure_salary_regression, regression_curves, department_similarity,
    title_sankey_links, title_sankey_nodes, gender_dept_ratio, gender_pay_by_dept, title_changes_by_gender,
    title_transition_stats, fastest_title_paths, retention_categories, retention_summary, department_stability,
    dept_forecast, dept_forecast_metrics,
)
#: Results whose size depends on parameters; they are stored too, but not listed.
DASHBOARD_EXTRAS = (silhouette_by_k, ward_hierarchy, mutual_information_matrix)


def dashboard_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all results of the dashboard from the same clean tables and store each as a table in the
    folder of this run; returns the rows of each."""
    path = _new_run(spark, folder, "dashboard")
    for result in (*DASHBOARD, *DASHBOARD_EXTRAS):
        storage.write_parquet(result(spark, folder), f"{path}/{result.__name__}")
    tables = {r.__name__: spark.read.parquet(f"{path}/{r.__name__}") for r in DASHBOARD}
    return _exp.row_counts(tables, "row_count").withColumnRenamed("table_name", "result_name")
