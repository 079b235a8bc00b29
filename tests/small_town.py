"""Raw test files for a synthetic town where prices increase with income and neighbourhood code."""

import json
from pathlib import Path

CODES = range(1, 31)
YEARS = range(2012, 2016)
ANALYSED_YEARS = YEARS[1:]


def price_line(name: str | None, prices: dict[int, float]) -> str:
    return json.dumps(
        {
            "_id": 0,
            "neigh_name ": name,
            "info": [{"year": y, "PerMeter": p} for y, p in prices.items()],
        }
    )


def write_raw_files(output_dir: Path) -> None:
    files = {
        f"income/{year}.csv": "\n".join(
            ["header", f"{year},99,,99,Unknown,1,-"]
            + [
                f'{year},{code % 3},District,{code},"Plaça, {code}",100,{50 + code}'
                for code in CODES
            ]
        )
        for year in YEARS
    }
    measures = {
        "Població": 100,
        "Superfície (ha)": 10,
        "Densitat (hab/ha)": 10,
        "Densitat neta (hab/ha)": 20,
    }
    density = [
        {"Any": year, "Codi_Barri": code, **measures}
        for year in YEARS
        for code in CODES
    ]
    files["density/all.json"] = json.dumps(density, indent=1)
    price_histories = {
        f" PLAÇA, {code}": {year: year + code for year in YEARS} for code in CODES
    }
    files["price/all.json"] = "\n".join(
        price_line(name, prices) for name, prices in price_histories.items()
    )

    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(text, encoding="utf-8")


def expected_features() -> list[tuple]:
    tiers = {code: ("low", "mid", "high")[(code - 1) // 10] for code in CODES}
    return [
        (
            code,
            f"Plaça, {code}",
            code % 3,
            year,
            50.0 + code,
            100,
            10.0,
            20.0,
            10.0,
            (code - 1) / 29,
            tiers[code],
        )
        for year in ANALYSED_YEARS
        for code in CODES
    ]
