"""Realign horizontally shifted cells with their headers.

Inserting or deleting a cell shifts the rest of its row by one column. Each candidate correction is
scored for a suspect row, and the one whose cells best fit their columns is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sheetfold.functions.text import is_present
from sheetfold.functions.wide import string_array_literal
from sheetfold.learning.dislocation import (
    MISFIT_THRESHOLD,
    UNUSUAL_FIT_THRESHOLD,
    CellModel,
    to_exact_decimal,
)
from sheetfold.operators.align import SHEET_KEY, align_sheets, header_markers
from sheetfold.operators.clean import normalize_names
from sheetfold.operators.joins import equi_join
from sheetfold.operators.merge import BY_PATH
from sheetfold.plans.headers import recover_headers_below_titles
from sheetfold.plans.report import build_report
from sheetfold.sources.catalog import Catalog
from sheetfold.storage.scratch import stage
from sheetfold.storage.versions import publish

# Sentinel field for a value past the last header. Such a value is unusual, but may be just a note.
_OVERFLOW = ":overflow"
_OVERFLOW_FIT = (UNUSUAL_FIT_THRESHOLD + MISFIT_THRESHOLD) / 2
_ROW_KEY = (*SHEET_KEY, "row_no")


def _field_at(place: Column) -> Column:
    """Return the field at a column position, or null if its header is unknown."""
    return when(place >= size("markers"), _OVERFLOW).otherwise(get("markers", place))


def _fit_score(field: Column) -> Column:
    model_score = when(field.isNotNull(), CellModel.fit_in(field))
    return when(field == _OVERFLOW, _OVERFLOW_FIT).otherwise(model_score)


def _cell_fit_metrics(score: Column) -> dict[str, Column]:
    """Return a cell's contribution to each row metric, or zeros if its fit score is null."""
    return {
        "strain": -to_exact_decimal(coalesce(score, lit(0.0))),
        "unusual": when(score < UNUSUAL_FIT_THRESHOLD, 1).otherwise(0),
        "fitting": when(score >= UNUSUAL_FIT_THRESHOLD, 1).otherwise(0),
    }


def _extract_scorable_cells(rows: DataFrame) -> DataFrame:
    """Return the non-empty cells under known headers or past the last header."""
    cells = rows.select(
        *_ROW_KEY, "markers", posexplode("cells").alias("place", "cell_value")
    )
    cells = cells.select(
        *_ROW_KEY, _field_at(col("place")).alias("field_name"), "cell_value"
    )
    return cells.filter(isnotnull("field_name") & is_present(col("cell_value")))


def _places() -> Column:
    return F.sequence(lit(0), greatest(size("headers"), size("cells")) - 1)


def _used_positions() -> Column:
    """Return the positions that have a header or a cell.

    An isolated cell can be thousands of columns past the rest.
    """
    return F.filter(
        _places(), lambda i: get("headers", i).isNotNull() | get("cells", i).isNotNull()
    )


def _drop_unused_positions(rows: DataFrame) -> DataFrame:
    """Restrict each row's arrays to ``_used_positions``."""

    def select_used(col_name: str) -> Column:
        in_bounds = F.filter("used", lambda i: i < size(col_name))
        return transform(in_bounds, lambda i: get(col_name, i))

    arrays = {
        col_name: select_used(col_name) for col_name in ("headers", "markers", "cells")
    }
    return rows.withColumn("used", _used_positions()).withColumns(arrays)


def _candidate_column_sequences(catalog: Catalog) -> Column:
    """Return the sequences of column positions along which a row's cells may have shifted.

    Columns may have been added or reordered after the shift. So besides all columns in their
    current order, the known columns are tried alone, with any one unknown column, and in catalog
    order.
    """
    catalog_markers = string_array_literal(
        dict.fromkeys(column.marker for column in catalog.columns)
    )
    first_positions = transform(
        catalog_markers, lambda marker: array_position("markers", marker) - 1
    )
    known = array_remove(first_positions.cast("array<int>"), -1)
    known_plus_one = transform(
        "places", lambda i: sort_array(array_union(known, array(i)))
    )
    return array_distinct(concat(array("places", known), known_plus_one))


def _generate_cell_shifts(suspects: DataFrame) -> DataFrame:
    """Explode suspect rows into one row per column sequence, ``step`` and position.

    Each has the ``cell_value`` and its field before (``now``) and after (``then``) the shift. A
    shift moves a sequence's cells from ``start`` onward by one position. ``is_free`` indicates that
    the shift starting here would neither push a value out of the sequence nor overwrite one.
    """
    position = col("place")
    start = col("start")
    step = col("step")
    displaced = get("lane", when(step > 0, size("lane") - 1).otherwise(start))
    return (
        suspects.select("*", posexplode("lanes").alias("lane_no", "lane"))
        .select("*", posexplode("lane").alias("start", "place"))
        .withColumn("step", explode(array(lit(-1), lit(1))))
        .select(
            *_ROW_KEY,
            "before",
            "lane_no",
            "step",
            (size("lane") - start).alias("reach"),
            (~is_present(get("cells", displaced))).alias("is_free"),
            get("cells", position).alias("cell_value"),
            _field_at(position).alias("now"),
            _field_at(get("lane", start + step)).alias("then"),
        )
    )


def _select_best_shifts(suspects: DataFrame, model: CellModel) -> DataFrame:
    """Select each row's best-fitting shift (``move``) that leaves no unusual cells, if any.

    A shift's effect is a sum over its cells, so one running sum covers every start position in a
    column sequence.
    """
    has_value = is_present(col("cell_value"))
    current, shifted = (
        _cell_fit_metrics(when(has_value, _fit_score(col(field))))
        for field in ("now", "then")
    )
    suffix_window = Window.partitionBy(*_ROW_KEY, "lane_no", "step").orderBy("reach")
    metrics_after = {
        name: col("before")[name]
        + F.sum(shifted[name] - current[name]).over(suffix_window)
        for name in current
    }
    return (
        model.recall(_generate_cell_shifts(suspects))
        .withColumns(metrics_after)
        .filter("is_free AND unusual = 0")
        .groupBy(*_ROW_KEY)
        .agg(
            F.min(struct("strain", "reach", "step", "lane_no", "fitting")).alias("move")
        )
    )


def _shifted_cell(place: Column) -> Column:
    """Return the cell at a position after applying the row's shift (``move``)."""
    sequence = get("lanes", "move.lane_no")
    step = col("move.step")
    index = (array_position(sequence, place) - 1).cast("int")
    start = size(sequence) - col("move.reach")
    source = when(index < start, place).when(
        index - step >= start, get(sequence, index - step)
    )
    return get("cells", source)


def repair_shifted_rows(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Realign shifted cells in raw sheet rows, adding ``status`` and the applied offset ``step``.

    Shifts are scored only for rows with an unusual cell, at a cost at most quadratic in row width.
    A row is 'repaired' if a shift leaves no unusual cells and makes more cells fit than before, so
    moving a bad value under an unknown header does not count. Other rows are left unchanged:
    'doubtful' if a cell scores below ``MISFIT_THRESHOLD``, and otherwise 'intact'.
    """
    marked = rows.withColumn("markers", header_markers(catalog))
    marked = marked.filter(
        arrays_overlap("headers", string_array_literal(catalog.markers))
    )
    cells = _extract_scorable_cells(marked)
    model = CellModel(cells.filter(col("field_name") != _OVERFLOW))
    score = _fit_score(col("field_name"))
    totals = [
        F.sum(metric).alias(name) for name, metric in _cell_fit_metrics(score).items()
    ]
    metrics_before = struct(*totals, F.min(score).alias("worst")).alias("before")
    unusual = (
        model.recall(cells)
        .groupBy(*_ROW_KEY)
        .agg(metrics_before)
        .filter("before.unusual > 0")
    )
    suspects = _drop_unused_positions(equi_join(marked, unusual, _ROW_KEY)).withColumn(
        "places", _places()
    )
    suspects = stage(
        suspects.withColumn("lanes", _candidate_column_sequences(catalog)), "suspects"
    )

    is_repaired = expr("move.fitting > before.fitting")
    status = when(is_repaired, "repaired").when(
        col("before.worst") < MISFIT_THRESHOLD, "doubtful"
    )
    shifted_by_position = map_from_arrays("used", transform("places", _shifted_cell))
    repairs = equi_join(
        suspects, _select_best_shifts(suspects, model), _ROW_KEY, "left"
    ).select(
        *_ROW_KEY,
        status.alias("status"),
        when(is_repaired, col("move.step")).alias("step"),
        when(is_repaired, shifted_by_position).alias("moved"),
    )
    repaired_cells = transform(_places(), lambda i: col("moved")[i])
    return (
        equi_join(rows, repairs, _ROW_KEY, "left")
        .withColumn(
            "cells", when(isnull("moved"), col("cells")).otherwise(repaired_cells)
        )
        .fillna({"step": 0, "status": "intact"})
        .select(*rows.columns, "step", "status")
    )


def build_repaired_report(checked_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the report from the output of ``repair_shifted_rows``.

    Excludes 'doubtful' rows and includes sheets whose header row is below a title.
    """
    rows = checked_rows.filter("status != 'doubtful'").select(
        *_ROW_KEY, "headers", "cells"
    )
    recovered = recover_headers_below_titles(rows, catalog.checked()).drop(
        "header_row_no"
    )
    cleaned = normalize_names(align_sheets(rows, catalog).unionByName(recovered))
    return build_report(stage(cleaned, "records"), catalog.fields, BY_PATH)


def run_repair(rows: DataFrame, catalog: Catalog, output: str) -> DataFrame:
    """Repair rows and publish them partitioned by ``status``, quarantining the 'doubtful' ones."""
    return publish(repair_shifted_rows(rows, catalog), output, partition_by=["status"])
