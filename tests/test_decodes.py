"""Every declared decode: each code, an unknown code and NULL give the expected label.

Expected labels come from the spec itself with the first label of a repeated
code winning, so this checks the decode machinery over every list; the
hand-written golden cases and the SQL comparisons check the lists.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from wardline.operators.marts import build_mart
from wardline.specs import marts as MS

SPECS = {m.name + ("" if m in MS.ALL_MARTS else "_full"): m
         for m in (*MS.ALL_MARTS, MS.HIV_FOLLOWUP_FULL, MS.TRIAGE_FULL, MS.ADVERSE_EVENTS_FULL)}
UNKNOWN = 987654321


def _expected(pairs, default, code):
    for c, label in pairs:
        if code is not None and c == code:
            return label
    return default


@pytest.mark.parametrize("name", sorted(n for n, m in SPECS.items()
                                        if any(isinstance(c, (MS.Decode, MS.TextDecode))
                                               for c in m.columns)))
def test_every_code_unknown_and_null(spark, name):
    spec = SPECS[name]
    decodes = [c for c in spec.columns if isinstance(c, (MS.Decode, MS.TextDecode))]
    depth = max(len(c.pairs) for c in decodes) + 2
    sources = list(dict.fromkeys(c.column for c in decodes))
    fields = [T.StructField("row_no", T.IntegerType())]
    for src in sources:
        text = any(isinstance(c, MS.TextDecode) and c.column == src for c in decodes)
        fields.append(T.StructField(src, T.StringType() if text else T.LongType()))

    def code_at(src, i):
        pairs = next(c.pairs for c in decodes if c.column == src)
        codes = [c for c, _ in pairs] + [UNKNOWN, None]
        return codes[i] if i < len(codes) else None

    rows = []
    for i in range(depth):
        row = [i]
        for f in fields[1:]:
            code = code_at(f.name, i)
            # text codes are padded and listed as they arrive: ' 1065,1066' reads as 1065
            row.append(None if code is None else (f" {code},1" if f.dataType == T.StringType()
                                                  else code))
        rows.append(row)
    df = spark.createDataFrame(rows, T.StructType(fields))
    narrow = MS.MartSpec(spec.name, spec.source, (MS.Copy("row_no"), *decodes))
    out = build_mart(df, narrow).collect()
    assert len(out) == depth
    for result in out:
        for c in decodes:
            code = code_at(c.column, result["row_no"])
            assert result[c.name] == _expected(c.pairs, c.default, code), (c.name, code)


# Hand-derived cases: (mart, column, input, expected label).
GOLDEN = [
    (MS.PATIENT_DEMOGRAPHICS, "dead", 1, "Yes"), (MS.PATIENT_DEMOGRAPHICS, "dead", 0, "NO"),
    (MS.PATIENT_DEMOGRAPHICS, "dead", None, "NO"),
    (MS.HIV_ENROLLMENT, "arv_status", 1, "Yes"), (MS.HIV_ENROLLMENT, "arv_status", 0, "No"),
    (MS.HIV_ENROLLMENT, "arv_status", 7, ""), (MS.HIV_ENROLLMENT, "arv_status", None, ""),
    (MS.HIV_ENROLLMENT, "in_school", 1, "Yes"), (MS.HIV_ENROLLMENT, "in_school", 2, "No"),
    (MS.HIV_ENROLLMENT, "in_school", 0, None), (MS.HIV_ENROLLMENT, "in_school", None, None),
    (MS.HIV_ENROLLMENT, "who_stage", 1204, "WHO Stage1"),
    (MS.HIV_ENROLLMENT, "who_stage", 1220, "WHO Stage1"),
    (MS.HIV_ENROLLMENT, "who_stage", None, ""),
    (MS.MCH_ANTENATAL_VISIT, "who_stage", 1204, "WHO Stage1"),
    (MS.MCH_ANTENATAL_VISIT, "who_stage", 1220, ""),
    (MS.PHARMACY_EXTRACT, "is_arv", 1, "Yes"), (MS.PHARMACY_EXTRACT, "is_arv", None, "No"),
    (MS.HIV_FOLLOWUP_FULL, "prophylaxis_given", "74250", "Dapsone"),
    (MS.HIV_FOLLOWUP_FULL, "prophylaxis_given", "105281,74250", "Cotrimoxazole"),
    (MS.HIV_FOLLOWUP_FULL, "prophylaxis_given", "x", None),
    (MS.TRIAGE_FULL, "nutritional_status", 114413, "Overweight/Obese"),
    (MS.MCH_POSTNATAL_VISIT, "syphilis_results", 1229, "Positive"),
]


@pytest.mark.parametrize("case", range(len(GOLDEN)))
def test_golden_decodes(spark, case):
    spec, column, value, label = GOLDEN[case]
    col = next(c for c in spec.columns if c.name == column)
    kind = T.StringType() if isinstance(value, str) or isinstance(col, MS.TextDecode) \
        else T.LongType()
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField(column, kind)]))
    got = build_mart(df, MS.MartSpec("t", "t", (col,))).first()[column]
    assert got == label
