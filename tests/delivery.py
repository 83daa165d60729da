"""Handwritten CSV source data for tests. All people and places are fictional."""

from pathlib import Path

# Rider 1 pays a month before their first trip. Rider 2's two ages are each off by one year.
# Rider 3 has a null membership flag, rider 4 an unparseable birthday, and rider 99 is unknown.
# Trips t1 and t4 have half-minute durations, t7 is outside the calendar and t9 has no end.
DELIVERY = {
    "riders": """\
1,Ana,Ruiz,"12 Oak St, Unit 3",1990-06-15,2020-06-15,,True
2,Ben,Okafor,7 Elm Ave,2000-03-05,2019-03-05,2021-12-01,False
3,Cy,Tran,9 Lake Rd,1980-02-29,2013-02-01,,
4,Dee,Park,1 Pine Ct,not-a-date,2021-01-01,,True
""",
    "payments": """\
1,2021-01-01,9.00,1
2,2021-02-01,9.00,1
3,2021-02-01,4.25,2
4,2021-02-15,6.25,2
5,2021-07-01,9.00,3
6,2022-02-01,9.00,4
7,2022-03-01,9.00,1
8,2021-02-01,5.00,99
""",
    "stations": """\
S1,Harbor Gate,41.875,-87.625
S2,"Museum, North Door",41.9375,-87.75
""",
    "trips": """\
t1,classic_bike,2021-02-07 08:00:00,2021-02-07 08:02:30,S1,S2,1
t2,electric_bike,2021-02-07 23:50:00,2021-02-08 00:20:00,S2,S1,1
t3,docked_bike,2021-02-08 08:10:00,2021-02-08 10:41:00,S1,S1,2
t4,classic_bike,2021-02-08 09:00:30,2021-02-08 09:00:00,S2,S1,2
t5,classic_bike,2021-07-03 12:00:00,2021-07-03 12:00:20,S1,S2,3
t6,electric_bike,2022-02-01 17:00:00,2022-02-01 17:45:00,,S2,4
t7,classic_bike,2022-03-02 07:00:00,2022-03-02 07:10:00,S1,S2,1
t8,classic_bike,2021-02-07 08:30:00,2021-02-07 08:40:00,S1,S2,99
t9,classic_bike,2021-02-07 08:45:00,,S1,,1
""",
}


def write_delivery(output_dir: Path, **overrides: str) -> str:
    """Write the source CSV files, applying any per-file overrides, and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, text in (DELIVERY | overrides).items():
        (output_dir / f"{name}.csv").write_text(text)
    return str(output_dir)
