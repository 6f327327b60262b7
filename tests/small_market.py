"""A made-up market of four plans, small enough to work out every answer by hand.

Texas has Alpha (plans A1 Silver, A2 Gold) and Beta (B1 Silver), Oklahoma has Gamma (C1 Bronze). Monthly premiums:

    A1  21: 100   30: 200        A2  21: 300   40: 500
    B1  21: 150   63: 250        C1  21: 80
"""

from __future__ import annotations

from test_warehouse_rules import AREA_COLS, COUNTY_COLS, CROSSWALK_COLS, PLAN_COLS, QUALITY_COLS, RATE_COLS, REQUEST_COLS, row, text_schema

BENEFIT_COLS = [
    "BusinessYear", "StateCode", "IssuerId", "PlanId", "StandardComponentId", "BenefitName", "IsCovered", "IsEHB", "QuantLimitOnSvc",
    "LimitQty", "LimitUnit", "Exclusions", "Explanation", "CopayInnTier1", "CopayInnTier2", "CopayOutofNet", "CoinsInnTier1",
    "CoinsInnTier2", "CoinsOutofNet", "SourceName", "ImportDate",
]
IMPORTED = {"SourceName": "s", "ImportDate": "2026-01-05 10:00:00"}
PLANS = {  # state, issuer, name of the issuer, metal level, type, service area, deductible, out-of-pocket maximum
    "10000TX0000001": ("TX", "10000", "Alpha", "Silver", "PPO", "S1", "$1,000", "5000"),
    "10000TX0000002": ("TX", "10000", "Alpha", "Gold", "HMO", "S1", "500", "4000"),
    "20000TX0000001": ("TX", "20000", "Beta", "Silver", "HMO", "S2", "Not Applicable", "6000"),
    "30000OK0000001": ("OK", "30000", "Gamma", "Bronze", "HMO", "S3", "3000", "8000"),
}
A1, A2, B1, C1 = PLANS
RATES = [
    (A1, "21", "100", "120"), (A1, "30", "200", None), (A2, "21", "300", "450"), (A2, "40", "500", None),
    (B1, "21", "150", None), (B1, "63", "250", None), (C1, "21", "80", "80"),
]
BENEFITS = [  # plan, benefit, covered, limited
    (A1, "Primary Care Visit", "Covered", "No"), (A1, "Emergency Room Services", "Covered", "No"), (A1, "Dental Check-Up", "Not Covered", None),
    (A2, "Primary Care Visit", "Covered", "Yes"), (A2, "Dental Check-Up", "Covered", "Yes"),
    (B1, "Primary Care Visit", "Not Covered", "No"), (C1, "Primary Care Visit", "Covered", "Yes"),
]


def year(**values: str) -> dict:
    return {"BusinessYear": "2026", **IMPORTED, **values}


def tables_of_market() -> dict:
    plans = [
        row(PLAN_COLS, **year(
            StateCode=s, IssuerId=i, IssuerMarketPlaceMarketingName=n, PlanId=f"{p}-01", StandardComponentId=p, PlanMarketingName=f"Plan {p}", MetalLevel=m,
            PlanType=t, ServiceAreaId=a, TEHBDedInnTier1Individual=d, TEHBInnTier1IndividualMOOP=o))
        for p, (s, i, n, m, t, a, d, o) in PLANS.items()
    ]
    rates = [
        row(RATE_COLS, **year(
            StateCode=p[5:7], IssuerId=p[:5], PlanId=p, RatingAreaId="Rating Area 1", Tobacco="No Preference", Age=age, IndividualRate=rate,
            IndividualTobaccoRate=tobacco, RateEffectiveDate="2026-01-01"))
        for p, age, rate, tobacco in RATES
    ]
    benefits = [
        row(BENEFIT_COLS, **year(StateCode=p[5:7], IssuerId=p[:5], PlanId=f"{p}-01", StandardComponentId=p, BenefitName=b, IsCovered=c, QuantLimitOnSvc=q))
        for p, b, c, q in BENEFITS
    ]
    areas = [
        row(AREA_COLS, **year(StateCode=s, IssuerId=i, ServiceAreaId=a, ServiceAreaName=a, CoverEntireState=whole, County=c, PartialCounty=part))
        for s, i, a, whole, c, part in [
            ("TX", "10000", "S1", "No", "48001", "No"), ("TX", "10000", "S1", "No", "48003", "Yes"), ("TX", "20000", "S2", "No", "48001", "No"),
            ("OK", "30000", "S3", "Yes", None, None),
        ]
    ]
    crosswalk = [
        row(CROSSWALK_COLS, State="TX", PlanID_2025=old, IssuerID_2025="10000", PlanID_2026=new, IssuerID_2026="10000", ReasonForCrosswalk=why, CrosswalkLevel="x")
        for old, new, why in [("10000TX0000009", A1, "Renamed"), ("10000TX0000008", "00000TX0000000", "Ended")]
    ]
    ratings = [
        row(QUALITY_COLS, IssuerId=p[:5], State=p[5:7], PlanId=p, OverallRatingValue=r)
        for p, r in [(A1, "4"), (A2, "NR - New-Ineligible for Scoring"), (B1, "3"), ("99999TX0000001", "5")]
    ]
    counties = [
        row(COUNTY_COLS, state_code="TX", state_name="Texas", state_fips="48", county_fips=f, full_fips=f"48{f}", county_name=n, county_display_name=f"{n} County")
        for f, n in (("001", "Ander"), ("003", "Brook"))
    ]
    columns = {
        "plan_attributes": PLAN_COLS, "plan_rates": RATE_COLS, "benefit_cost_sharing": BENEFIT_COLS, "service_area_counties": AREA_COLS,
        "plan_crosswalk": CROSSWALK_COLS, "quality_ratings": QUALITY_COLS, "county_lookup": COUNTY_COLS,
    }
    rows = dict(zip(columns, (plans, rates, benefits, areas, crosswalk, ratings, counties)))
    return {name: (rows[name], text_schema(columns[name])) for name in columns}


REQUESTS = [  # key, created, closed, agency, complaint, status, borough, channel, address
    ("1", "01-05T00", "01-05T04", "DEP", "Noise", "Closed", "BRONX", "PHONE", "1 Elm"), ("2", "01-06T00", "01-06T10", "DEP", "Noise", "Closed", "bronx ", "ONLINE", "1 Elm"),
    ("3", "02-01T00", None, "DEP", "Leak", "Open", "QUEENS", "PHONE", None), ("4", "02-02T00", "02-03T00", "HPD", "HEAT/HOT WATER", "Closed", "QUEENS", "ONLINE", "2 Oak"),
    ("5", "02-03T00", "02-03T02", "HPD", "HEAT/HOT WATER", "Pending", "BRONX", "PHONE", "2 Oak"), ("6", "02-04T00", None, "HPD", "Leak", None, "Unspecified", "UNKNOWN", "3 Ash"),
]


def request_table() -> dict:
    def when(text: str | None) -> str | None:
        return text and f"2024-{text}:00:00.000"

    rows = [
        row(REQUEST_COLS, unique_key=k, created_date=when(c), closed_date=when(e), agency=a, agency_name=f"{a} office", complaint_type=t, descriptor="d", status=s,
            borough=b, open_data_channel_type=ch, incident_address=ad)
        for k, c, e, a, t, s, b, ch, ad in REQUESTS
    ]
    return {"service_requests": (rows, text_schema(REQUEST_COLS))}
