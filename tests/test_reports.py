"""End-to-end report jobs over small made-up CSV files with padded fields."""

from __future__ import annotations

import datetime as dt
from larkspur.session import work_folder
from larkspur.streaming import folders

# Made-up allocation and transaction rows, some fields padded with spaces.
NODES_CSV = """customer_id,region_id,node_id,start_date,end_date
1,1,1,2020-01-01,2020-01-11
 1 ,1,1, 2020-01-01 ,2020-01-11
1,1,2,2020-01-12,2020-01-15
1,1,1,2020-01-16,2020-01-21
1,1,3,2020-01-22,9999-12-31
2,2,1,2020-02-27,2020-03-02
3,2,,2020-01-01,
"""
TXNS_CSV = """customer_id,txn_date,txn_type,txn_amount
1,2020-01-02,deposit,100
1,2020-01-05, deposit ,50
1,2020-01-09,purchase,30
1,2020-03-01,withdrawal,20
2,2020-01-03,purchase,10
3,2020-01-04,deposit,70
4,2020-01-06,deposit,5
4,2020-01-07,deposit,5
4,2020-01-08,purchase,1
4,2020-01-09,purchase,2
"""
REGIONS_CSV = "region_id,region_name\n1,North  \n2,South\n3,Empty\n"

# Made-up dispatch rows: a 12-hour clock, a null type and a tie at the largest delay.
FIRE_CSV = """CallNumber,CallType,CallDate,WatchDate,AvailableDtTm,Address,Zipcode,NumAlarms,Delay
1,Medical,01/02/2018,01/01/2018,01/02/2018 01:05:00 AM,A St,94101,1,2.5
2,Medical,01/03/2018,01/03/2018,01/03/2018 01:05:00 PM,B St,94101,1,9.0
3,Alarm,01/09/2018,01/08/2018,01/09/2018 12:05:00 AM,C St,94102,2,9.0
4,,01/10/2018,01/10/2018,01/10/2018 12:05:00 PM,D St,,1,
5,Alarm,12/31/2017,12/31/2017,,E St,94101,3,1.5
"""


def _file(spark, folder, name, text):
    path = f"{folder}/{name}"
    folders.write_text(spark, path, text)
    return path


def test_command_line_runs_an_analysis(spark, capsys):
    from larkspur.__main__ import analyses, main
    from tests.conftest import tables_dir

    assert {"bank_closing_balance", "fire_peak_months", "call_daily_top_callees"} <= set(analyses())
    assert main(["--list"]) == 0 and "bank_unique_nodes" in capsys.readouterr().out
    out = f"{work_folder(spark, 't-cli')}/result"
    assert main(["bank_unique_nodes", tables_dir("sf0.01"), out]) == 0
    assert spark.read.parquet(out).first().unique_nodes == 6
