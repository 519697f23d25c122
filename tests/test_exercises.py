"""Driver timesheet totals and the comma-laid weather summary, on rows made up for the test."""

from __future__ import annotations

from marquee.plans import exercises
from tests.compare import assert_same_rows


def test_driver_totals_dataframe_and_sql_agree(spark, scratch):
    # Made-up drivers and timesheets (names, numbers and addresses are invented).
    with open(f"{scratch}/drivers.csv", "w") as f:
        f.write("driverId,name,ssn,location,certified,wage_plan\n1,Ann Example,000000001,1 Test Rd.,Y,hours\n2,Bo Sample,000000002,2 Mock St.,N,miles\n")
    with open(f"{scratch}/timesheet.csv", "w") as f:
        f.write("driverId,week,hours_logged,miles_logged\n1,1,40,2000\n1,2,45,2100\n3,1,10,300\n")
    drivers, timesheet = exercises.read_driver_tables(spark, f"{scratch}/drivers.csv", f"{scratch}/timesheet.csv")
    expected = [(1, "Ann Example", "000000001", "1 Test Rd.", "Y", "hours", 2, 85, 4100), (2, "Bo Sample", "000000002", "2 Mock St.", "N", "miles", None, None, None)]
    assert_same_rows([tuple(r) for r in exercises.timesheet_totals(drivers, timesheet).collect()], expected)
    assert_same_rows([tuple(r) for r in exercises.timesheet_totals_sql(spark, drivers, timesheet).collect()], expected)


def test_comma_weather_summary(spark):
    # Made-up comma-laid observations, including a missing and an untrusted reading.
    lines = [
        "0043011990,1949,raw,+0111,1,+9999",
        "0043011990,1949,raw,+0078,1,+9999",
        "0043011990,1950,raw,-0011,1,+9999",
        "0043011990,1950,raw,+9999,1,+9999",
        "0043011990,1950,raw,+0500,3,+9999",
        "bad line",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in exercises.comma_weather_summary(df).collect()]
    assert_same_rows(got, [(1949, 2, 78, 111, 94.5), (1950, 1, -11, -11, -11.0)])
