"""Small raw tables in which nearly every value is an edge case. All data, valid or malformed, is synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support.deliveries import REGISTER_HEADER, workbook
from tests.support.shapes import Point, encode, square
from weirworks.sources.tables import MONTHLY_RAIN_COLUMNS

NAMES = [
    *(
        "Alder",
        "Alder",
        "ALDER",
        "Aldér",
        "Alders",
        "Aldar",
        "Alde",
        "Miller",
        "Milller",
        "Miler",
        "Mill-er",
        "1990",
    ),
    *(
        "İğne",
        "Ｗide",
        "𝔸lder",
        "Плотина",
        " Birch ",
        "birch",
        "",
        " ",
        "-99",
        "-99.0",
        " -99",
        "#1",
        "NULL",
        None,
    ),
]
COUNTRIES = [
    *["Turkey"] * 8,
    "turkey",
    " Turkey",
    "Türkiye",
    "Côte d'Azur/Nord",
    "007",
    "",
    "-99",
    None,
]
TEXTS = [
    'say "no"',
    '"',
    '""',
    "a,b",
    "one\ntwo",
    "one\r\ntwo",
    "cr\r",
    "back\\",
    '\\"',
    "\t x ",
    "é" * 9000,
    "",
    None,
]
AMOUNTS = [
    0.0,
    -0.0,
    0.5,
    1.0,
    2.5,
    2.5,
    10.0,
    100.0,
    1234.5678,
    1e-7,
    -3.0,
    -99.0,
    -99.5,
    math.nan,
    None,
]
SCORES = [
    0.0,
    -0.0,
    12.5,
    50.0,
    94.9,
    95.0,
    100.0,
    100.0,
    100.0,
    -99.0,
    math.inf,
    math.nan,
    None,
]
YEARS = [0, 1, 1899, 1900, 1950, 1975, 1990, 2021, 2022, 2100, 2101, 9999, -99, None]
INTEGERS = [0, 1, 7, 7, 40, 900, 900, -5, -99, None]
MEASURE_TEXTS = [
    "12 m",
    "1,250.5 Mcm",
    "-3m",
    "-0m",
    "approx. .5",
    "12-16 m",
    "1e3",
    "-99",
    "-99.0",
    "٣",
    "",
    None,
]
YEAR_TEXTS = [
    "1990",
    " 1990 ",
    "1990.0",
    "1990.00",
    "c. 1990",
    "1899",
    "0000",
    "1990\n",
    "-99",
    "unknown",
    None,
]
DATE_TEXTS = [
    *(
        "2020-02-03",
        " 03/02/2020 ",
        "31/02/2020",
        "29/02/2000",
        "1900-02-29",
        "3/2/2020",
        "2020-02",
        "0000-01-01",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2020-02-03 10:00",
        "2020-02-03\n",
        "-99",
        "",
        None,
    ),
]
BASIN_CODES = [
    "211111111111",
    "211111111112",
    "212000000000",
    "011111111111",
    "21111111111",
    "2" * 12 + "\n",
    None,
]
STAGES = ["P", "U", None]
STATUSES = [
    "In operation",
    "Under construction",
    " UNDER CONSTRUCTION ",
    "-99",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    (179.9999, 10.0),
    (-179.9999, 10.0),
    (0.0, 90.0),
    (120.0, 89.9999),
    (0.0, 0.0),
    (200.0, 45.0),
]
EDGE_CASE_SHAPES = [
    None,
    b"",
    encode("Point", (10.0, 45.0))[:-3],
    encode("Point", (10.0, 45.0)) + b"\0",
    encode("Point", (math.nan, math.nan)),
    encode("MultiPoint", [(10.0, 45.0)]),
    encode("LineString", [(10.01, 45.01)]),
    encode("LineString", [(-170.0, -80.0), (190.0, 170.0)]),
    encode(
        "MultiLineString",
        [[], [(179.999, 10.0), (180.0, 10.001)], [(-60.0, 89.999), (60.0, 89.999)]],
    ),
    encode("Polygon", []),
    encode("Polygon", [square(-300.0, -100.0, 600.0), square(10.0, 45.0, 0.03)]),
    encode("MultiPolygon", [[], [[(10.0, 45.0), (10.02, 45.02)]]]),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all ten raw tables, satisfying only the guaranteed constraints, such as unique IDs."""
    rng = _RandomDataGenerator(seed)
    reach_ids = rng.ids(150, 0, -99)
    basin_ids = rng.ids(40, 0, -99)
    dam_ids = rng.ids(160)
    reach_keys = [*reach_ids, *[reach_ids[9]] * 60, *[-99, 5, None] * 8]
    basin_keys = [*basin_ids, *[basin_ids[9]] * 20, *[-99, 5, None] * 3]
    dam_values = dict(
        dam_name=NAMES,
        country=COUNTRIES,
        hyriv_id=reach_keys,
        year_dam=YEARS,
        cap_mcm=AMOUNTS,
    )
    dam_keys = [*dam_ids[:60], *[dam_ids[0]] * 30, 1, 2, 3, -99, None, None]
    edits = rng.rows(
        dict(edit_id=rng.ids(200)),
        dam_id=dam_keys,
        edit_kind=[*["upsert"] * 8, "delete", "delete", "UPSERT", "-99", None],
        edited_at=[*(rng.moment() for _ in range(12)), None],
        received_at=rng.moment,
        dis_avg_ls=INTEGERS,
        **dam_values,
    )
    reservoirs = rng.rows(
        dict(dam_id=rng.choices(dam_keys, k=40)), res_name=NAMES, shape=rng.polygon
    )
    register_rows = rng.rows(
        dict(row_id=rng.ids(150)),
        **dict(
            dam_name=NAMES,
            country=COUNTRIES,
            river=NAMES,
            year_built=YEAR_TEXTS,
            dam_status=STATUSES,
        ),
        **dict(
            dam_height=MEASURE_TEXTS, capacity=MEASURE_TEXTS, last_update=DATE_TEXTS
        ),
    )
    return {
        "barriers": rng.rows(
            dict(dam_id=dam_ids),
            **dict(
                river=NAMES,
                hybas_l12=basin_keys,
                dam_hgt_m=AMOUNTS,
                dis_avg_ls=INTEGERS,
                power_mw=AMOUNTS,
            ),
            **dict(
                main_use=["Irrigation", "irrigation", "-99", None],
                orig_src=NAMES,
                comments=TEXTS,
            ),
            **dam_values,
            shape=rng.point,
        ),
        "reservoirs": reservoirs + reservoirs[:8],
        "reaches": rng.rows(
            dict(objectid=rng.ids(260)),
            **dict(
                reach_id=reach_keys,
                bas_id=basin_keys,
                river_name=NAMES,
                country=COUNTRIES,
                csi=SCORES,
            ),
            **dict(
                length_km=AMOUNTS, dis_av_cms=SCORES, volume_tcm=AMOUNTS, shape=rng.line
            ),
        ),
        "river_network": rng.rows(
            dict(hyriv_id=reach_ids, next_down=rng.links(reach_ids)),
            **dict(
                hybas_l12=basin_keys,
                length_km=AMOUNTS,
                catch_skm=AMOUNTS,
                dis_m3_pyr=SCORES,
                shape=rng.line,
            ),
            **dict.fromkeys(
                ("ele_mt_cav", "slp_dg_cav", "for_pc_cse", "crp_pc_cse", "urb_pc_cse"),
                INTEGERS,
            ),
        ),
        "basins": rng.rows(
            dict(hybas_id=basin_ids, next_down=rng.links(basin_ids)),
            pfaf_id=BASIN_CODES,
            **dict(sub_area=AMOUNTS, pop_ct_ssu=AMOUNTS, shape=rng.polygon),
            **dict.fromkeys(
                (
                    "ele_mt_sav",
                    "tmp_dc_syr",
                    "for_pc_sse",
                    "crp_pc_sse",
                    *MONTHLY_RAIN_COLUMNS,
                ),
                INTEGERS,
            ),
        ),
        "register_books": rng.deliveries(
            "file_bytes", [rng.book() for _ in range(5)] + _edge_case_workbooks()
        ),
        "register_rows": register_rows
        + [{**row, "row_id": index} for index, row in enumerate(register_rows[:20])],
        "planned_files": rng.deliveries(
            "csv_text", [rng.csv_file() for _ in range(6)] + _edge_case_csv_files()
        ),
        "planned_dams": [
            {
                **dam,
                **dict(
                    zip(
                        ("lon", "lat"),
                        rng.choice(
                            [*[rng.place()] * 12, (None, 45.0), (10.0, math.nan)]
                        ),
                    )
                ),
            }
            for dam in rng.rows(
                dict(row_id=rng.ids(120)),
                **dict(
                    dam_name=NAMES,
                    country=COUNTRIES,
                    capacity_mw=AMOUNTS,
                    stage=STAGES,
                    start_year=YEARS,
                ),
            )
        ],
        "barrier_edits": edits + edits[:20] + edits[:1] * 70,
    }


class _RandomDataGenerator(Random):
    """Generator of random rows, IDs, links, geometries and files."""

    def rows(self, fixed_columns: dict[str, list], **pools) -> list[dict]:
        """Build rows from `fixed_columns`, filling each other column by sampling a list or calling a function."""
        rows = [
            dict(zip(fixed_columns, values)) for values in zip(*fixed_columns.values())
        ]
        for row in rows:
            row |= {
                name: pool() if callable(pool) else self.choice(pool)
                for name, pool in pools.items()
            }
        return rows

    def ids(self, count: int, *extra_ids: int) -> list[int]:
        """Return unique, unsorted IDs. The two largest collide if cast to double."""
        return [*self.sample(range(100, 10_000), count), 2**60, 2**60 + 1, *extra_ids]

    def links(self, ids: list[int]) -> list[int | None]:
        """Return targets forming 1-, 2- and 4-node cycles, an outlet, null and dangling links, and upstream trees."""
        targets = [*(ids[index] for index in (0, 2, 1, 4, 5, 6, 3)), 0, None, 5]
        return targets + [
            ids[self.choice([index - 10, self.randrange(index)])]
            for index in range(10, len(ids))
        ]

    def moment(self) -> datetime:
        offset = timedelta(
            hours=12 * self.randrange(8), microseconds=self.choice([-1, 0, 0, 1])
        )
        return datetime(2024, 12, 30, tzinfo=UTC) + offset

    def corner(self) -> Point:
        """Return a point on a coarse grid, so that ties, shared boundaries and touching geometries are common."""
        return 10 + self.randrange(24) / 200, 45 + self.randrange(24) / 200

    def place(self) -> Point:
        off_grid_point = (10 + self.random() / 80, 45 + self.random() / 80)
        return self.choice(
            [
                self.corner(),
                self.corner(),
                off_grid_point,
                off_grid_point,
                self.choice(EDGE_CASE_COORDINATES),
            ]
        )

    def path(self, num_points: int) -> list[Point]:
        x, y = self.corner()
        return [
            (x + self.randrange(5) / 200, y + self.randrange(5) / 200)
            for _ in range(num_points)
        ]

    def point(self) -> bytes | None:
        return self._mostly("Point", self.place())

    def line(self) -> bytes | None:
        return self._mostly(
            *self.choice(
                [("LineString", self.path(3)), ("MultiLineString", [self.path(2)] * 2)]
            )
        )

    def polygon(self) -> bytes | None:
        x, y = self.corner()
        square_with_hole = [square(x, y, 0.04), square(x + 0.005, y + 0.005, 0.03)]
        circle = [
            [
                (x + math.cos(step / 16) / 60, y + math.sin(step / 16) / 60)
                for step in range(100)
            ]
        ]
        geometries = [
            ("Polygon", square_with_hole),
            ("Polygon", [self.path(3)]),
            ("MultiPolygon", [circle, [square(x, y, 0.02)]]),
        ]
        return self._mostly(*self.choice(geometries))

    def book(self) -> bytes:
        pools = [
            [*NAMES, 1990, ("Al", "der")],
            COUNTRIES,
            NAMES,
            [1990, 1990.0, "1990.0", 1899, -99, None],
        ]
        pools += [
            [12.5, 1e-7, 1e21, "12 m"],
            MEASURE_TEXTS,
            STATUSES,
            [date(2020, 2, 3), date(1999, 12, 30), "n/a"],
        ]
        column_indices = self.sample(range(2, 8), 5) + [1, 0]
        header = [
            self.choice([str.upper, str])(REGISTER_HEADER[index])
            for index in column_indices
        ]
        return workbook(
            [
                header,
                [],
                *(
                    [self.choice(pools[index]) for index in column_indices]
                    for _ in range(12)
                ),
            ]
        )

    def csv_file(self) -> str:
        numeric_strings = [
            "10.5",
            " 10.5 ",
            "-1e2",
            "+3",
            "2030.0",
            "2030",
            "2030.5",
            "99999999999",
            "NaN",
            "1d",
            "",
        ]
        pools = {
            "Dam Name": NAMES,
            "COUNTRY": COUNTRIES,
            "Capacity (MW)": MEASURE_TEXTS,
            "Stage": ["P", "U", ""],
        }
        pools |= {
            "LON": numeric_strings,
            "lat": ["1", "-2.5"],
            "Start Year": numeric_strings,
            "Remarks": TEXTS,
        }
        pools |= {"Débit.Moyen": ["1", "-20"], "": ["x"], 'Owner, "main"': [""]}
        header = self.sample(list(pools), 9)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(15):
            record = [*(self.choice(pools[name]) for name in header), "surplus"]
            writer.writerow(record[: self.choice([9, 9, 9, 9, 10, 4, 1, 0])])
        return (
            self.choice(["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}\n\r\n"])
            + buffer.getvalue()
        )

    def deliveries(self, content_column: str, contents: list) -> list[dict]:
        contents = contents + contents[:1] * 3 + contents[-1:]
        file_columns = {content_column: contents, "file_id": self.ids(len(contents))}
        return self.rows(file_columns, file_name=["same name"], received_at=self.moment)

    def _mostly(self, geom_type: str, coords: list | Point) -> bytes | None:
        return (
            self.choice(EDGE_CASE_SHAPES)
            if self.random() < 0.25
            else encode(geom_type, coords, self.choice("<>"))
        )


def _edge_case_workbooks() -> list[bytes]:
    colliding_columns = workbook([["Dam Name", "dam_name"], ["a", "b"]])
    unnamed_column = workbook([["Dam Name", None, "Owner"], [None, "stray"]])
    return [
        workbook([]),
        workbook([["Only a Header"]]),
        unnamed_column,
        colliding_columns,
        b"",
        colliding_columns[:200],
    ]


def _edge_case_csv_files() -> list[str]:
    files_without_records = ["", "\N{BYTE ORDER MARK}\n", "Only a Header"]
    return [
        *files_without_records,
        "Dam Name\n \nLast",
        "Row Index,Shape\n7,arch",
        "Dam Name,dam_name\na,b\n",
    ]
