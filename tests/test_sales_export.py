"""The raw sales export on hand-made lines. All sales are made up for these tests."""

from datetime import datetime

from cohortflow.plans.sales_export import damaged_lines, parse_export, readable_sales

GOOD = '2/14/21 2:50,Product1,"1,200",Visa,"Mirul, ""Vi"" Nel",Oslo ,,Norway,12/31/99 23:59,2/30/21 10:15,59.9,N/A'


def test_export_lines(spark):
    lines = [
        GOOD,
        GOOD,
        "02/04/49 02:50,P,-5,Visa,N,C,S,K,1/1/50 0:00,x,.5,-7",
        "Transaction_date,Product,Price,Payment_Type,Name,City,State,Country,Account_Created,Last_Login,Latitude,Longitude",
        "  ",
        None,
        "1/1/21 1:00,P,12",
        "13/1/21 1:00,P,12,V,N,C,S,K,1/1/20 0:00,1/1/20 0:00,1,2",
        "1/1/21 1:00,P,1,200,V,N,C,S,K,1/1/20 0:00,1/1/20 0:00,1,2",
        "1/1/21 1:00,P,12.5,V,N,C,S,K,1/1/20 0:00,1/1/20 0:00,1,2",
    ]
    parsed = parse_export(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    sales = {r.line_id: tuple(r)[1:] for r in readable_sales(parsed).collect()}
    first = (
        datetime(2021, 2, 14, 2, 50), "Product1", 1200, "Visa", 'Mirul, "Vi" Nel', "Oslo", None, "Norway",
        datetime(1999, 12, 31, 23, 59), None, 59.9, None,
    )
    assert sales == {
        0: first,
        1: first,
        2: (datetime(2049, 2, 4, 2, 50), "P", -5, "Visa", "N", "C", "S", "K", datetime(1950, 1, 1), None, 0.5, -7.0),
    }
    assert {r.line_id: r.reason for r in damaged_lines(parsed).collect()} == {
        6: "wrong number of fields",
        7: "no readable transaction time",
        8: "wrong number of fields",
        9: "no readable price",
    }


def test_very_long_damaged_lines(spark):
    tail = ",V,N,C,S,K,1/1/20 0:00,1/1/20 0:00,1,2"
    lines = [
        '"' * 1_000_000,
        "1/1/21 1:00," + '""' * 500_000 + ",12" + tail,
        '1/1/21 1:00,P,"1' + ",000" * 200_000 + '"' + tail,
        "," * 1_000_000,
        "x" * 1_000_000,
        '1/1/21 1:00,P "12" a,12' + tail,
    ]
    parsed = parse_export(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    assert {r.line_id: len(r.product) for r in readable_sales(parsed).collect()} == {1: 499_999, 5: 8}
    assert {r.line_id: r.reason for r in damaged_lines(parsed).collect()} == {
        0: "wrong number of fields", 2: "no readable price", 3: "wrong number of fields", 4: "wrong number of fields"
    }
