"""Flattening long observations into wide staging rows.

A clinical form arrives as one observation per question. A staging row
holds, per encounter (or per repeating group within an encounter), one
column per question: the latest live answer wins, by ``obs_datetime``, then
``date_created``, then ``obs_id``. The header (patient, facility, visit day)
comes from the encounter's row with the largest ``obs_id``.

The whole form is one ``groupBy`` with one ``max_by`` per column: every
task merges its rows partially before the shuffle and each key's state is
a handful of values, so an encounter with many repeated answers or a
patient with a tenth of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.specs.forms import Answer, FormSpec


def answer_order() -> Column:
    """Which answer is the latest: by obs_datetime, then date_created, then obs_id."""
    return F.struct("obs_datetime", "date_created", "obs_id")


def _value(answer: Answer) -> Column:
    v = F.col(answer.field)
    if answer.convert == "date":
        return F.to_date(v)
    if answer.convert == "int":
        return v.try_cast("int")
    return v


def group_keys(spec: FormSpec) -> list[str]:
    return ["encounter_id", "obs_group_id"] if spec.grouped else ["encounter_id"]


def form_rows(obs: DataFrame, spec: FormSpec) -> DataFrame:
    """Observations of one form; grouped forms keep only rows with a group id."""
    rows = obs.filter(F.col("form") == spec.form)
    if spec.grouped:
        rows = rows.filter(F.col("obs_group_id").isNotNull())
    return rows


def _last_header(*fields: str) -> Column:
    """The named fields of a key's row with the largest ``obs_id``."""
    day = F.to_date("encounter_datetime").alias("visit_date")
    return F.max_by(F.struct(*[day if f == "visit_date" else F.col(f) for f in fields]), F.col("obs_id"))


def _header_columns(spec: FormSpec) -> list[Column]:
    """Header of a flattened row; it is voided only if every observation of its key is."""
    return [F.col("_voided" if h == "voided" else f"_h.{h}").alias(h) for h in spec.header]


def flatten_form(obs: DataFrame, spec: FormSpec) -> DataFrame:
    """One wide row per encounter (or observation group) of ``spec.form``.

    Every key with a row of the form gets a row, even if no answer is live;
    a column whose question has no live answer is NULL, and a winning answer
    with a NULL value gives NULL.
    """
    keys = group_keys(spec)
    rows = form_rows(obs, spec)
    live = F.col("voided") == 0
    header = _last_header(*[h for h in spec.header if h != "voided"])
    answers = [F.max_by(_value(a), F.when(live & (F.col("concept_id") == a.concept),
                                          answer_order())).alias(a.column)
               for a in spec.answers]
    flat = rows.groupBy(*keys).agg(header.alias("_h"), F.min("voided").alias("_voided"), *answers)
    return flat.select(*keys, *_header_columns(spec),
                       *[a.column for a in spec.answers])


def flatten_forms(obs: DataFrame, specs: Sequence[FormSpec]) -> DataFrame:
    """All of ``specs`` flattened in one pass: one scan and one shuffle of the observations.

    Returns one row per form and key with the form's header in ``_h`` and
    every form's answers in columns ``_a0``, ``_a1``, ... (NULL for the
    other forms); :func:`split_form` takes one form's rows back out in the
    layout of :func:`flatten_form`. Writing this result once and splitting
    the stored rows reads the largest table once instead of once per form.
    """
    forms = [s.form for s in specs]
    grouped = [s.form for s in specs if s.grouped]
    rows = obs.filter(F.col("form").isin(forms))
    group_id = F.lit(None).cast("bigint")
    if grouped:
        group_id = F.when(F.col("form").isin(grouped), F.col("obs_group_id"))
    live = F.col("voided") == 0
    header = _last_header("patient_id", "location_id", "visit_date", "date_created",
                          *[c for c in obs.columns if c == "visit_id"])
    answers = []
    for spec in specs:
        mine = live & (F.col("form") == spec.form)
        answers += [F.max_by(_value(a), F.when(mine & (F.col("concept_id") == a.concept),
                                               answer_order()))
                    for a in spec.answers]
    return rows.groupBy("form", "encounter_id", group_id.alias("obs_group_id")).agg(
        header.alias("_h"), F.min("voided").alias("_voided"), *[a.alias(f"_a{i}") for i, a in enumerate(answers)])


def split_form(flattened: DataFrame, specs: Sequence[FormSpec], spec: FormSpec,
               ungrouped: bool = False) -> DataFrame:
    """One form's rows of :func:`flatten_forms` over ``specs``, as :func:`flatten_form` gives them.

    ``spec`` may differ from its form's entry in ``specs`` in its header only.
    With ``ungrouped``, observations of a grouped form outside any group are
    one more row per encounter, without a group id.
    """
    first = 0
    for s in specs:
        if (s.form, s.answers, s.grouped) == (spec.form, spec.answers, spec.grouped):
            break
        first += len(s.answers)
    else:
        raise ValueError(f"form {spec.form} is not among the flattened forms")
    part = flattened.filter(F.col("form") == spec.form)
    if spec.grouped and not ungrouped:
        part = part.filter(F.col("obs_group_id").isNotNull())
    return part.select(*group_keys(spec), *_header_columns(spec),
                       *[F.col(f"_a{first + i}").alias(a.column)
                         for i, a in enumerate(spec.answers)])


def touched_keys(obs: DataFrame, spec: FormSpec, changed: Column) -> DataFrame:
    """Distinct encounter (or group) keys of ``spec.form`` with a row meeting ``changed``."""
    return form_rows(obs, spec).filter(changed).select(*group_keys(spec)).distinct()


def pivot_doses(groups: DataFrame, slots: Sequence[tuple[str, int, int | None]]) -> DataFrame:
    """Immunization card: per patient, the earliest date of each vaccine and dose slot.

    Only complete rows (vaccine, dose and date known) in a listed slot count;
    patients with none are absent.
    """
    def in_slot(vaccine: int, dose: int | None) -> Column:
        cond = F.col("vaccine") == vaccine
        return cond if dose is None else cond & (F.col("dose_number") == dose)

    complete = groups.filter(F.col("vaccine").isNotNull() & F.col("dose_number").isNotNull()
                             & F.col("date_given").isNotNull())
    any_slot = None
    for _, vaccine, dose in slots:
        c = in_slot(vaccine, dose)
        any_slot = c if any_slot is None else any_slot | c
    listed = complete.filter(any_slot)
    return listed.groupBy("patient_id").agg(
        *[F.min(F.when(in_slot(v, d), F.col("date_given"))).alias(name) for name, v, d in slots])


def dose_dates_per_encounter(groups: DataFrame,
                             slots: Sequence[tuple[str, int, int | None]]) -> DataFrame:
    """Per immunization encounter, the date each vaccine and dose slot was given in it.

    ``groups`` are flattened immunization groups with ``visit_date`` and
    ``date_created`` in their header. Every encounter gets one row; a slot
    counts only complete groups (vaccine, dose and date known) and holds the
    earliest such date, NULL if none. The patient, day and entry time are
    those of the encounter's group with the largest id. A row without a group
    id stands for answers outside any group and gives no dose.
    """
    complete = (F.col("obs_group_id").isNotNull() & F.col("vaccine").isNotNull() & F.col("dose_number").isNotNull()
                & F.col("date_given").isNotNull())

    def in_slot(vaccine: int, dose: int | None) -> Column:
        cond = complete & (F.col("vaccine") == vaccine)
        return cond if dose is None else cond & (F.col("dose_number") == dose)

    # Group ids are unique within an encounter, so the three fields come from
    # one group; taken one by one they keep the aggregate hash-based.
    group = F.coalesce("obs_group_id", F.lit(-1))
    header = [F.max_by(c, group).alias(c) for c in ("patient_id", "visit_date",
                                                             "date_created")]
    return groups.groupBy("encounter_id").agg(
        *header,
        *[F.min(F.when(in_slot(v, d), F.col("date_given"))).alias(name) for name, v, d in slots])


def live_distinct(obs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Live observations (``voided = 0``) with exact copies kept once."""
    return obs.filter(F.col("voided") == 0).select(*columns).distinct()
