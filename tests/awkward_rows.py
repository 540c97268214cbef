"""Synthetic edge-case rows for testing the input feeds.

The malformed numbers, codes and CSV text below are intentional.
"""

import math

from tests.builders import utc_timestamp, cost, extract, fuel, ticket, traffic

NAN, INF = math.nan, math.inf
LATE_TIMESTAMP = utc_timestamp("2024-06-30T23:59:59")

INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "0x1p3",
    "\t7",
    "1,5",
    "٣",
]
EDGE_CASE_NUMBERS = [" 4 ", "+3.", ".5e1", "-2", "1E+1", "0"]

_TRAFFIC = [
    traffic(carrier="\u3000wn\u00a0", passengers=700.5),
    traffic(seats=300.0, passengers=90.5, distance=700.0),
    traffic(aircraft_type="B737-8", ramp_to_ramp=INF, passengers=None),
    traffic(aircraft_type="071", departures_performed=-3.5, passengers=1200.0),
    traffic(origin="AAA ", passengers=410.0),
    traffic(origin="AAAX", month=8, passengers=130.0),
    traffic(origin='a,"', dest=" é𝔸", aircraft_type="#1\\", passengers=333.0),
    traffic(origin="L\nF", dest="C\r\nR", passengers=222.0),
    traffic(origin="LOP", dest="LOP", distance=250.0, passengers=10.0),
    traffic(dest="FAR", distance=5001.0),
    traffic(dest="NIL", distance=NAN),
    traffic(dest="REV"),
    traffic(dest="REV", seats=-1000.0, passengers=-800.0, received_at=LATE_TIMESTAMP),
    traffic(dest="NEW", seats=0.0),
    traffic(dest="NEW", passengers=77.0, received_at=LATE_TIMESTAMP),
    traffic(carrier="ONCE", year=2021, month=3),
    traffic(
        carrier="ONCE", year=2021, month=3, seats=-1000.0, received_at=LATE_TIMESTAMP
    ),
    traffic(carrier="NOPAX", passengers=0.0, ramp_to_ramp=None),
    traffic(
        carrier="NOPAX",
        dest="CCC",
        passengers=0.0,
        departures_performed=4,
        ramp_to_ramp=0,
    ),
    traffic(carrier="UNFILED"),
    traffic(carrier="UNFILED", month=10),
    *(traffic(carrier=carrier) for carrier in (None, "", " \t")),
    *(traffic(month=month) for month in (None, 0, 13)),
    *(traffic(year=year) for year in (None, 999, 10000)),
    traffic(origin=""),
    traffic(dest=None, aircraft_type=""),
]

_TICKETS = [
    *(ticket(passengers=text) for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS),
    *(ticket(market_fare=text) for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS),
    *(ticket(market_distance=miles) for miles in (NAN, NAN, None, 0.0, -0.0)),
    *(ticket(airport_group=path) for path in ("", "AAA", "AAA:AAA:AAA")),
    *(ticket(airport_group=f"AAA:{stop}:BBB") for stop in ("", "CCC", "???", "NOC")),
    ticket(received_at=LATE_TIMESTAMP),
    ticket(origin="AAAZ", market_fare="90000"),
    ticket(origin='a,"', dest=" é𝔸x"),
    ticket(dest="CCC", passengers="0"),
    ticket(dest="NEW", quarter=3),
    ticket(reporting_carrier="nopax"),
    ticket(reporting_carrier="NEVER FLEW"),
    ticket(reporting_carrier=None),
    ticket(quarter=5),
    ticket(origin=None),
]

_FUEL = [
    fuel(sdomt_cost=NAN, sdomt_gallons=-INF, total_cost=5.0),
    fuel(carrier="NOPAX"),
    fuel(carrier="NOPAX", received_at=LATE_TIMESTAMP),
    fuel(carrier="ONCE", year=2021, month=3),
    fuel(carrier="NEVER FLEW", sdomt_cost=None),
    fuel(month=13),
    fuel(carrier=""),
]

_COSTS = [
    *(cost(tot_dir_maint=text) for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS),
    cost(carrier="NOPAX", tot_dir_maint="-30"),
    cost(carrier=None, pilot_fly_ops="999999999"),
    cost(quarter=0),
]

_TRAFFIC_HEADER = (
    "dest,Origin,\u00a0Carrier ,YEAR,MONTH,AIRCRAFT_TYPE,SEATS,PASSENGERS,DISTANCE,"
    "RAMP_TO_RAMP,DEPARTURES_PERFORMED,,DEST"
)
_TICKET_HEADER = "year,quarter,origin,dest,carrier,pax"
_TRAFFIC_LINES = [
    _TRAFFIC_HEADER,
    '007,1E3, wn ,2023.0,7.00,071,100,80,300,90,2,"x, ""y""",ZZZ',
    "",
    '"A,B","""Q""",WN,2023,7,"",100,n/a,,90,2,,',
    "AAA,BBB,,2023,7,071,100,80,300,90,2,,",
    _TRAFFIC_HEADER,
    "AAA,BBB,WN,2023,7.5,071,100,80,300,90,2,,",
    "AAA,BBB,WN,1e30,7,071,100,80,300,90,2,,",
    "AAA,BBB,WN,2023,7,071,100,80,300,90,2,",
    "AAA,BBB,WN,2023,7,071,100,80,300,90,2,,,",
    'AAA,B"B,WN,2023,7,071,100,80,300,90,2,,',
    '"AAA" ,BBB,WN,2023,7,071,100,80,300,90,2,,',
    "AAA,B\rB,WN,2023,7,071,100,80,300,90,2,\u2028,",
    " ",
]

_EXTRACTS = [
    extract(-1, "traffic", "\ufeff" + "\r\n".join(_TRAFFIC_LINES)),
    extract(-2, "traffic", _TRAFFIC_HEADER, received_at=LATE_TIMESTAMP),
    extract(-3, "traffic", "\n" + _TRAFFIC_HEADER),
    extract(-4, "traffic", 'YEAR,"MONTH\n2023,7'),
    extract(-5, "fuel", None),
    extract(-6, "costs", ""),
    extract(-7, None, "Fuel Cost ($),__,Société\n1,2,3"),
    extract(-8, "Fuel", "YEAR\n2023"),
    extract(
        -9,
        "fuel",
        "Year,Month,AirlineID,TotalCost,SDomCost,TSGallons\n2023,7,19393,5,,x\n",
    ),
    extract(
        -10, "fuel", "YEAR,MONTH,UNIQUE_CARRIER,TOTAL_COST,TSGALLONS\n2023,7,WN,1,1"
    ),
    extract(
        -11,
        "costs",
        "year,quarter,carrier,Ground Personnel,repairs,REPAIRS,Other Flt\n"
        "2023,3,WN,30,60,999,9\n,,,2e9,0,0,0\n2023,5,WN,1,1,1,1",
    ),
    extract(
        -12,
        "costs",
        "year,quarter,carrier,wages,maint,station\n2023,3,WN,3,6,9\n,,,2e9,0",
    ),
    extract(-13, "tickets", f"{_TICKET_HEADER},fare,mktfare\n2023,3,1E3X,007,WN,2,9,"),
    extract(-14, "tickets", f"{_TICKET_HEADER},fare\n2023,3,1E3,007,WN,2,90"),
    extract(-15, "tickets", f"{_TICKET_HEADER}\n2023,3,1E3,,WN,2\n2023,3,A,B,WN,2"),
]

_AIRPORTS = [
    {"airport": "AAA", "area": "Test Coast", "latitude": 10.0, "longitude": 179.0},
    {"airport": "BBB", "area": None, "latitude": -5.0, "longitude": -170.0},
    {"airport": "CCC", "area": "", "latitude": 20.0, "longitude": 170.0},
    {"airport": "NOC", "area": "Test Coast", "latitude": NAN, "longitude": 1.0},
]

_SETTINGS = [
    {"config_name": name, "cost_bucket": bucket, "setting": setting, "amount": amount}
    for name, bucket, setting, amount in [
        ("it's sparse", "fuel", "071", 5.0),
        ("it's sparse", "fuel", "B737-8", NAN),
        ("it's sparse", "labor", "departures", INF),
        ("wrong bucket", "catering", "pax", 1.0),
        ("wrong weight", "labor", "pax", None),
    ]
]

EDGE_CASE_ROWS = {
    "traffic": _TRAFFIC,
    "tickets": _TICKETS,
    "fuel": _FUEL,
    "costs": _COSTS,
    "extracts": _EXTRACTS,
    "airports": _AIRPORTS,
    "settings": _SETTINGS,
}
