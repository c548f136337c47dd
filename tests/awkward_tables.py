"""Small input tables covering edge cases. All names, values and malformed strings are synthetic test data."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np

from monthwise.plans.panel import INDICATORS
from tests.support import month

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
EARLY = datetime(2020, 1, 1)
MIDDLE = datetime(2024, 1, 1)
LATE = datetime(2025, 2, 1)

# Months of history per market. Lags consume the first 12, leaving 78, 70, 7, 6, 2, 1 and 0 feature rows.
HISTORY_MONTHS_BY_MARKET = {1: 90, 2: 82, 3: 19, 4: 18, 5: 14, 6: 13, 7: 5}
PEGGED_MARKET = 2


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "markets": [
            (1, "Élan ", "ELN", 1),
            (2, None, None, 1),
            (3, "Three", "ELN", 1),
            (4, "Four", "F", None),
        ],
        "source_catalog": _make_catalog(),
        "price_bars": _make_price_bars(rng),
        "stat_responses": _make_responses(),
        "agency_observations": _make_agency_rows(rng),
        "indicator_values": _make_indicators(rng),
        "series_files": _make_series_files(rng),
        "forecast_lines": _make_forecast_lines(rng),
        "saved_models": _make_saved_models(),
    }


def make_response_body(series) -> str:
    return json.dumps({"CompactData": {"DataSet": {"Series": series}}})


def make_observations(n_months: int, base_value: float = 100.0) -> list[dict]:
    return [
        {"@TIME_PERIOD": f"{month(i):%Y-%m}", "@OBS_VALUE": str(base_value + i)}
        for i in range(n_months)
    ]


def _make_random_walk(rng, n: int, base_value: float) -> list[float]:
    return (base_value * np.exp(rng.normal(0.003, 0.03, n).cumsum())).tolist()


def _make_indicators(rng) -> list[tuple]:
    rows = []
    for market_id, n_months in HISTORY_MONTHS_BY_MARKET.items():
        for indicator_index, name in enumerate(INDICATORS):
            is_pegged = market_id == PEGGED_MARKET and name in (
                "fx_rate",
                "equity_index",
            )
            values = (
                [3.1] * n_months
                if is_pegged
                else _make_random_walk(rng, n_months, 5.0**indicator_index)
            )
            day = 1 if name == "inflation" else 28
            rows += [
                (market_id, name, month(i, day), value, EARLY)
                for i, value in enumerate(values)
            ]
    missing_key = (1, "oil", month(40, 28))
    rows = [row for row in rows if row[:3] != missing_key]
    return [
        *rows,
        *rows[::9],
        (*missing_key, None, LATE),
        *[(1, "gold", month(20, 28), value, LATE) for value in NON_FINITE_VALUES],
        (1, "gold", month(21, 3), 77.0, LATE),
        (1, "gold", month(22, 28), 1.5, MIDDLE),
        (1, "gold", month(22, 28), 1.25, MIDDLE),
        (1, "interest_rate", month(70, 28), 0.0, LATE),
        (1, "oil", month(71, 28), 0.0, LATE),
        (1, "oil", None, 5.0, EARLY),
        (1, "Gold", month(1), 1.0, EARLY),
        (1, "oil ", month(1), math.nan, EARLY),
        (1, "oil ", month(30), None, LATE),
        (1, "undated", None, 1.0, EARLY),
        (7, "gold", date(2004, 11, 30), 9.0, EARLY),
        (7, "oil", date(2005, 1, 1), None, LATE),
        (-8, "inflation", month(0), 0.0, EARLY),
        (-8, "inflation", month(12), 2.0, MIDDLE),
        (-8, "𝔸", month(0), 1.0, EARLY),
        (-8, "ﬁ", month(0), 1.0, EARLY),
    ]


def _make_catalog() -> list[tuple]:
    indicator_sources = {
        "gold": ("price", "GOLD"),
        "oil": ("price", "OIL"),
        "equity_index": ("price", "IDX"),
        "fx_rate": ("price", "FX"),
        "inflation": ("statistical", "M.GOOD"),
        "interest_rate": ("agency", "MONTHLY"),
        "money_supply": ("agency", "WEEKLY"),
        "fx_reserves": ("agency", "MISJUDGED"),
    }
    sources = [
        (market_id, name, *source, None)
        for market_id in (1, 2)
        for name, source in indicator_sources.items()
    ]
    sources += [
        (1, "extra", "Price", "GOLD", None),
        (1, "oil", "price", "GOLD", month(30, 16)),
        (1, ' odd, "name" ', "agency", "SINGLE", None),
        (2, None, "price", "SHORT", None),
        (3, "oil", "price", "OIL", month(5, 20)),
        (3, "fx_rate", "price", "FX", month(2, 2)),
        (3, None, "agency", "MISJUDGED", month(1, 10)),
        (3, None, "agency", "QUARTERLY", month(1, 15)),
        (3, None, "statistical", "M.MIXED", month(99)),
        (4, None, "price", "ABSENT", None),
        (4, None, "price", "IDX", month(47)),
        (4, None, "price", "BLANK", None),
        (4, None, "statistical", "M.BAD", None),
        (4, None, "statistical", "M.ABSENT", None),
        (4, None, "agency", "UNDATED", None),
        (4, None, "agency", "WEEKLY", month(200)),
    ]
    return [(source_id, *source) for source_id, source in enumerate(sources, start=1)]


def _make_price_bars(rng) -> list[tuple]:
    start, bars = datetime(2010, 1, 1), []
    for ticker, step_hours, n_bars in [
        ("GOLD", 61, 600),
        ("OIL", 120, 300),
        ("IDX", 168, 215),
        ("FX", 72, 500),
    ]:
        for i, close in enumerate(_make_random_walk(rng, n_bars, 50.0)):
            bar_ts = start + timedelta(hours=step_hours * i)
            if ticker == "IDX" and 20 <= i < 32:
                continue
            close = (
                NON_FINITE_VALUES[i % 4]
                if i % 23 < 2
                else close * (10 if i % 97 == 5 else 1)
            )
            bars.append(
                (ticker, bar_ts, close, bar_ts + timedelta(days=45, seconds=i % 5 == 0))
            )
    bars += [(ticker, bar_ts, 51.0, LATE) for ticker, bar_ts, *_ in bars[::41]]
    bars += [
        (ticker, bar_ts, 52.0, fetched_at)
        for ticker, bar_ts, _, fetched_at in bars[::37]
    ] + bars[::11]
    for ticker, n_days in [("SHORT", 30), ("gold ", 31)]:
        bars += [
            (ticker, start + timedelta(days=day), day - 1.0, start)
            for day in range(n_days)
        ]
    bars += [
        ("BLANK", start, None, EARLY),
        ("BLANK", datetime(2010, 12, 1), math.nan, EARLY),
    ]
    bars += [
        ("LONE", datetime(2010, 10, 17, 0, 30), 4.0, start),
        ("GOLD", None, 1.0, EARLY),
    ]
    bars += [("OIL", datetime(1899, 12, 31), 2.0, EARLY), ("UNDATED", None, 1.0, EARLY)]
    return [
        (ticker, bar_ts, None, None, None, close, 0, fetched_at)
        for ticker, bar_ts, close, fetched_at in bars
    ]


def _make_responses() -> list[tuple]:
    valid_body = make_response_body({"Obs": make_observations(50)})
    periods = [
        "2011",
        2012,
        "2011-13",
        "2011-1",
        " 2011-01",
        "2011-01-01",
        "2011-Q1",
        "0000",
        None,
        "2010-01",
    ]
    values = [
        1.5,
        "-2e3",
        ".5",
        "",
        "NaN",
        "Infinity",
        "n/a",
        "1d",
        "0x10",
        "1e999",
        None,
        True,
        [1],
        {},
    ]
    edge_cases = [{"@TIME_PERIOD": period, "@OBS_VALUE": "7"} for period in periods]
    edge_cases += [
        {"@TIME_PERIOD": "2015-05", "@OBS_VALUE": value} for value in values
    ] + [{}, None, 5, "text"]
    mixed_series = [
        {"Obs": make_observations(9) + edge_cases},
        {"Obs": make_observations(1)[0]},
        {},
        None,
        {"Obs": None},
        {"Obs": 3},
    ]
    responses = [
        (
            "M.GOOD",
            MIDDLE,
            200,
            make_response_body({"Obs": make_observations(60, 5.0)}),
        ),
        ("M.GOOD", MIDDLE, 200, valid_body),
        ("M.GOOD", EARLY, 200, make_response_body({"Obs": make_observations(12)})),
        ("M.GOOD", LATE, 200, make_response_body({"Obs": make_observations(11)})),
        ("M.GOOD", LATE, 503, valid_body),
        ("M.GOOD", LATE, None, None),
        ("M.MIXED", EARLY, 200, make_response_body(mixed_series)),
        ("M.REPEATED_KEY", EARLY, 200, '{"note": 1, "note": 2, ' + valid_body[1:]),
    ]
    invalid_bodies = [
        None,
        "",
        "<html>Try again</html>",
        valid_body[:-9],
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.lower(),
    ]
    invalid_bodies += [
        valid_body + suffix
        for suffix in (',"end of body"', ',"end of body"]', "]", ",1")
    ]
    invalid_bodies += [
        make_response_body(series)
        for series in (None, "text", 5, [], {}, {"Obs": []}, "[]")
    ]
    responses += [("M.BAD", EARLY, 200, body) for body in invalid_bodies]
    return [
        (response_id, *response)
        for response_id, response in enumerate(responses, start=1)
    ]


def _make_agency_rows(rng) -> list[tuple]:
    dates_by_code = {
        "MONTHLY": [month(i) for i in range(50) if i != 3],
        "WEEKLY": [month(0) + timedelta(weeks=week) for week in range(215)],
        "MISJUDGED": [
            month(0),
            *(month(1) + timedelta(days=10 * step) for step in range(150)),
        ],
        "QUARTERLY": [month(3 * quarter) for quarter in range(8)],
        "SINGLE": [month(4, 9)],
        "UNDATED": [None],
    }
    dates_by_code |= {
        f"GAP{days}": [month(0), month(0) + timedelta(days=days)]
        for days in (27, 28, 31, 32)
    }
    rows = [
        (code, obs_date, value, EARLY)
        for code, dates in dates_by_code.items()
        for obs_date, value in zip(
            dates, _make_random_walk(rng, len(dates), 9.0), strict=True
        )
    ]
    revisions = [
        (code, obs_date, value, LATE)
        for code, obs_date, *_ in rows[::13]
        for value in (8.0, 8.5, math.nan)
    ]
    return [
        *rows,
        *rows[::7],
        *revisions,
        ("QUARTERLY", month(30), None, LATE),
        ("WEEKLY", None, 1.0, LATE),
    ]


def _make_series_files(rng) -> list[tuple]:
    def make_csv(start_month: int, n: int, line_ending: str = "\n", values=None) -> str:
        lines = [
            f"{month(start_month + i)},{value}"
            for i, value in enumerate(values or _make_random_walk(rng, n, 4.0))
        ]
        return line_ending.join(["DATE,CODE", *lines, ""])

    dirty_lines = " 2012-03-05 , 1e1 ,revised\n2012-03-05,+4.\n\n2012-02-30,1\n2012-4-1,1\n2012-05-09,.\n2012-06-09\nend"
    files = [
        (1, "cpi.csv", make_csv(0, 5)),
        (1, "cpi_new.csv", "﻿" + make_csv(0, 60, "\r\n")),
        (1, "blé prices.csv", make_csv(3, 60) + dirty_lines),
        (
            1,
            "crude_new.csv",
            make_csv(0, 58, values=["", "NaN", *_make_random_walk(rng, 55, 9.0), 900]),
        ),
        (1, "wages.csv", "2010-01-01,5\n"),
        (1, "empty.csv", None),
        (5, "_b.csv", make_csv(0, 30, values=[1.5] * 30)),
        (1, "CPI.CSV", make_csv(0, 3)),
        (1, "transformed_data_old.csv", make_csv(0, 3)),
        (2, "cpi.csv", make_csv(0, 30, values=[0.1] * 30)),
        (2, "policy_rate.csv", make_csv(0, 30)),
        (2, "policy_rate_new.csv", ""),
        (3, "cpi.csv", make_csv(0, 10)),
        (3, "crude.csv", make_csv(20, 10)),
        (4, "cpi.csv", make_csv(0, 20)),
        (4, "crude.csv", make_csv(0, 20, values=["."] * 20)),
        (5, "crude.csv", make_csv(0, 30)),
        (6, "cpi.csv", make_csv(0, 19)),
    ]
    return [
        (file_id, market_id, name, EARLY, content)
        for file_id, (market_id, name, content) in enumerate(files)
    ]


def _make_forecast_lines(rng) -> list[tuple]:
    line_counts = {
        (1, "fx_rate", "stacked"): 45,
        (1, "equity_index", "lasso"): 31,
        (1, "equity_index", "Lasso "): 30,
        (2, "equity_index", "lasso"): 1,
        (9, "cpi", "svr"): 12,
    }
    rows = []
    for file_key, n_lines in line_counts.items():
        for i, actual in enumerate(_make_random_walk(rng, n_lines, 4000.0)):
            line_date = month(i + 20)
            date_str = (
                f" {line_date} "
                if i % 2
                else f"{line_date.month}/{line_date.day}/{line_date.year}"
            )
            predicted = (
                NON_FINITE_VALUES[i % 4] if i % 7 == 3 else actual + rng.normal(0, 90)
            )
            rows.append((*file_key, i + 2, date_str, actual, predicted))
    date_strings = [
        "02/01/2012",
        "2012-03-01",
        "2/30/2012",
        "2012-3-1",
        "1/1/12",
        "13/1/2012",
        "Date",
        "",
        None,
    ]
    rows += [
        (1, "fx_rate", "stacked", 100 + i, date_str, None if i else 0.0, 1.0)
        for i, date_str in enumerate(date_strings)
    ]
    for model, predicted in [
        ("stacked", 3.1),
        ("lasso", 3.1),
        ("mlr", 3.0),
        ("svr", None),
    ]:
        rows += [
            (2, "fx_rate", model, i + 2, str(month(i + 20)), 3.1, predicted)
            for i in range(10)
        ]
    return [*rows, *rows[::5], (3, "fx_rate", "stacked", 2, None, 1.0, 1.0)]


def _make_saved_models() -> list[tuple]:
    def make_term(feature_name, weight=0.5, center=None, spread=None):
        return {
            "feature_name": feature_name,
            "weight": weight,
            "center": center,
            "spread": spread,
        }

    valid_terms = [
        make_term("oil_lag1"),
        make_term("oil_lag1", 2.0, 100.0, 7.0),
        make_term("cal_year", 1.0, 2000.0, 0.0),
    ]
    invalid_term_lists = [
        None,
        [None],
        [make_term("oil", None)],
        [make_term("Oil")],
        [make_term(None)],
        [make_term("fx_rate")],
        [make_term("row_no")],
    ]
    invalid_term_lists += [
        [make_term("oil", math.nan)],
        [make_term("oil", 1.0, math.inf)],
        [make_term("oil", 1.0, 0.0, math.nan)],
    ]
    models = [
        (market_id, "equity_index", "lasso", EARLY, 1.0, valid_terms)
        for market_id in (1, 5, 6, 99)
    ]
    models += [
        (1, "equity_index", "lasso", EARLY, 2.0, valid_terms),
        (1, "equity_index", "mlr", LATE, None, valid_terms),
        (1, "equity_index", "mlr", EARLY, 1.0, valid_terms),
        (1, "equity_index", "svr", EARLY, 1.0, [make_term("oil_naflag")]),
        (1, "fx_rate", "svr", EARLY, 1.0, [make_term("oil_naflag")]),
        (1, "cpi", "svr", EARLY, 1.0, []),
        (2, "fx_rate", "mlr", EARLY, 3.1, []),
    ]
    models += [
        (1, "fx_rate", f"broken {i}", EARLY, 1.0, terms)
        for i, terms in enumerate(invalid_term_lists)
    ]
    return [(model_id, *model) for model_id, model in enumerate(models, start=1)]
