"""Labels of the testing and enrolment marts, written out here and not taken from their declaration."""

from __future__ import annotations

import pytest

from wardline.operators.marts import mart_column
from wardline.specs import marts as MS

HTS_TEST = {
    "referred": ({1065: "Yes", 1066: "No"}, None),
    "test_strategy": ({
        "164163": "HP: Hospital Patient Testing", "164953": "NP: HTS for non-patients",
        "164954": "VI:Integrated VCT Center", "164955": "VS:Stand Alone VCT Center",
        "159938": "HB:Home Based Testing", "159939": "MO: Mobile Outreach HTS", "161557": "Index testing",
        "166606": "SNS - Social Networks", " 5622 x": "O:Other"}, ""),
    "hts_entry_point": ({
        "5485": "In Patient Department(IPD)", "160542": "Out Patient Department(OPD)", "162181": "Peadiatric Clinic",
        "160552": "Nutrition Clinic", "160538": "PMTCT ANC", "160456": "PMTCT MAT", "1623": "PMTCT PNC",
        "160541": "TB", "162050": "CCC", "159940": "VCT", "159938": "Home Based Testing",
        "159939": "Mobile Outreach", "162223": "VMMC", "160546": "STI Clinic", "160522": "Emergency",
        "163096": "Community Testing", "5622": "Other"}, ""),
}
HIV_ENROLLMENT = {
    "entry_point": ({
        159938: "HBTC", 160539: "VCT Site", 159937: "MCH", 160536: "IPD-Adult", 160537: "IPD-Child,",
        160541: "TB Clinic", 160542: "OPD", 162050: "CCC", 160551: "Self Test,", 5622: "Other(eg STI)"}, ""),
    "arv_status": ({1: "Yes", 0: "No"}, ""),
    "ever_on_pmtct": ({1065: "Yes", 1066: ""}, ""),
    "ever_on_pep": ({1: "Yes", 1065: ""}, ""),
    "ever_on_prep": ({1065: "Yes", 1: ""}, ""),
    "ever_on_haart": ({1185: "Yes", 1065: ""}, ""),
    "who_stage": ({1204: "WHO Stage1", 1220: "WHO Stage1", 1205: "WHO Stage2", 1221: "WHO Stage2",
                   1206: "WHO Stage3", 1222: "WHO Stage3", 1207: "WHO Stage4", 1223: "WHO Stage4"}, ""),
    "relationship_of_treatment_supporter": ({
        973: "Grandparent", 972: "Sibling", 160639: "Guardian", 1527: "Parent", 5617: "Spouse", 163565: "Partner",
        5622: "Other"}, ""),
    "discontinuation_reason": ({
        159492: "Transferred Out", 160034: "Died", 5240: "Lost to Follow", 819: "Cannot afford Treatment",
        5622: "Other", 1067: "Unknown"}, ""),
    "in_school": ({1: "Yes", 2: "No"}, None),
    "orphan": ({1: "Yes", 2: "No"}, None),
    "previous_regimen": ({
        "164968": "AZT/3TC/DTG", "164969": "TDF/3TC/DTG", "164970": "ABC/3TC/DTG", "164505": "TDF-3TC-EFV",
        "792": "D4T/3TC/NVP", "160124": "AZT/3TC/EFV", "160104": "D4T/3TC/EFV", "1652": "3TC/NVP/AZT",
        "161361": "EDF/3TC/EFV", "104565": "EFV/FTC/TDF", "162201": "3TC/LPV/TDF/r", "817": "ABC/3TC/AZT",
        "162199": "ABC/NVP/3TC", "162200": "3TC/ABC/LPV/r", "162565": "3TC/NVP/TDF", "162561": "3TC/AZT/LPV/r",
        "164511": "AZT-3TC-ATV/r", "164512": "TDF-3TC-ATV/r", "162560": "3TC/D4T/LPV/r", "162563": "3TC/ABC/EFV",
        "162562": "ABC/LPV/R/TDF", "162559": "ABC/DDI/LPV/r"}, None),
}


@pytest.mark.parametrize("spec, labels", [(MS.HTS_TEST, HTS_TEST), (MS.HIV_ENROLLMENT, HIV_ENROLLMENT)])
def test_every_code_has_its_published_label(spark, spec, labels):
    decoded = {c.name: c for c in spec.columns if not isinstance(c, MS.Copy)}
    assert set(decoded) == set(labels)
    for name, (expected, other) in labels.items():
        kind = "string" if isinstance(next(iter(expected)), str) else "int"
        unknown = "7" if kind == "string" else 7
        rows = spark.createDataFrame([(code,) for code in (*expected, unknown, None)], f"{name} {kind}")
        found = rows.select(rows[name].alias("code"), mart_column(decoded[name]).alias("label")).collect()
        assert dict(found) == expected | {unknown: other, None: other}, name
