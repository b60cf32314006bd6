"""Synthetic tables with known patterns for the models to learn, mixed with edge-case rows."""

import math
import random
from datetime import date, datetime, timedelta

from tests import odd_rows


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate sales and daily reports from simple models, plus some edge-case rows of each."""
    rng = random.Random(seed)
    edge_cases = odd_rows.all_tables(seed)
    reports = [
        report
        for index in range(16)
        for report in _generate_daily_reports(rng, f"Land {index}")
    ]
    return {
        "housing_staging": [_generate_sale(rng, n) for n in range(1_600)]
        + edge_cases["housing_staging"][:60],
        "daily_deaths": reports + edge_cases["daily_deaths"][:60],
    }


def _generate_sale(rng: random.Random, sale_id: int) -> dict:
    """Generate a sale priced from its assessed value (land only if vacant), with annual growth."""
    sale_date = date(2013, 1, 1) + timedelta(days=rng.randrange(7 * 365))
    city, price_factor = rng.choice([("ALTON", 1), ("BRAY", 2), ("COLE", 4)])
    is_lot = rng.random() < 0.1
    year_built = rng.randrange(1960, 2022)
    land_value = int(20_000 * price_factor * rng.lognormvariate(0, 0.3))
    building_value = (
        0 if is_lot else int(90_000 * price_factor * rng.lognormvariate(0, 0.4))
    )
    is_vacant = is_lot or year_built > sale_date.year
    price = (land_value if is_vacant else land_value + building_value) * 1.07 ** (
        sale_date.year - 2013
    )
    assessment = {
        "landvalue": land_value,
        "buildingvalue": building_value,
        "totalvalue": land_value + building_value,
    }
    sale = {
        "uniqueid": sale_id,
        "parcelid": f"P{rng.randrange(700)}",
        "landuse": "VACANT LOT" if is_lot else "HOUSE",
        "propertyaddress": f"{sale_id} OAK ST, {city}",
        "saledate": f"{sale_date:%B} {sale_date.day}, {sale_date.year}",
        "saleprice": int(price * rng.lognormvariate(0, 0.1))
        * rng.choice([10] + [1] * 60),
        "soldasvacant": "Yes" if is_vacant != (rng.random() < 0.01) else "n",
        **(
            assessment | {"yearbuilt": "" if is_lot else year_built}
            if rng.random() < 0.8
            else {}
        ),
    }
    return {name: str(value) for name, value in sale.items()}


def _generate_daily_reports(rng: random.Random, location: str) -> list[dict]:
    """Generate reports with periodic case counts, deaths lagging by two weeks, and missing days."""
    log_baseline = rng.uniform(5, 9)
    phase = rng.uniform(0, 2 * math.pi)

    def sample_cases(day: int) -> float:
        return math.exp(log_baseline + math.sin(day / 12 + phase)) * rng.lognormvariate(
            0, 0.2
        )

    return [
        {
            "continent": "Asia",
            "location": location,
            "date": datetime(2021, 1, 1) + timedelta(days=day),
            "new_cases": int(sample_cases(day)),
            "new_deaths": int(sample_cases(day - 14) / 50),
        }
        for day in range(110)
        if rng.random() < 0.95
    ]
