"""Small hand-made trip files with one row per edge case.

All rows are made up for the tests. DOLocationID doubles as the row number.
"""

import os

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
          "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,"
          "Airport_fee,cbd_congestion_fee")

EDGE_ROWS = [
    '1,2025-01-04 08:15:00,2025-01-04 08:45:00,1.0,10.0,1.0,N,132,1,1,40.00,0,0.5,8.00,0,1,49.50,0,0,0',
    '2,2025-01-04 23:59:59,2025-01-05 00:20:00,2.0,12.0,2.0,"N,Y",132,2,2,50.00,0,0.5,,0,1,51.50,0,0,0',
    '1,2025-01-05 00:00:00,2025-01-05 00:10:00,1.9,2.0,1.0,Y,161,3,1,10.00,0,0.5,2.00,0,1,13.50,0,0,0',
    '1,2025-01-05 09:00:00,2025-01-05 09:10:00,0.0,2.0,1.0,N,161,4,1,10.00,0,0.5,2.00,0,1,13.50,0,0,0',
    '1,2025-01-05 10:00:00,2025-01-05 10:10:00,,2.0,,,161,5,0,10.00,0,0.5,2.00,0,1,13.50,,,0',
    '1,2025-01-05 11:00:00,2025-01-05 11:05:00,0.5,1.0,1.0,N,161,6,1,6.00,0,0.5,1.00,0,1,8.50,0,0,0',
    '2,2025-01-05 12:00:00,2025-01-05 12:01:00,1.0,0.0,1.0,N,161,7,2,3.00,0,0.5,0.00,0,1,4.50,0,0,0',
    '2,2025-01-05 13:00:00,2025-01-05 13:10:00,1.0,2.0,1.0,N,161,8,4,-1.00,0,0.5,0.00,0,1,0.50,0,0,0',
    '2,2025-01-06 07:00:00,2025-01-06 07:10:00,1.0,2.0,1.0,N,236,9,3,10.00,0,0.5,0.00,0,1,0.00,0,0,0',
    '2,2025-01-06 08:00:00,,1.0,2.0,1.0,N,236,10,1,10.00,0,0.5,2.00,0,1,13.50,0,0,0',
    '1,not-a-date,2025-01-06 09:10:00,1.0,2.0,1.0,N,236,11,1,10.00,0,0.5,2.00,0,1,13.50,0,0,0',
    '1,2025-01-06 10:00:00,2025-01-06 10:15:00,1.0,3.0,1.0,N,,12,2,12.00,0,0.5,,0,1,13.50,0,0,0',
    '1,2024-12-31 23:50:00,2024-12-31 23:40:00,1.0,4.0,1.0,N,48,13,1,20.00,0,0.5,-1.00,0,1,20.50,0,0,0',
    '1,2025-01-06 11:00:00,2025-01-06 11:10:00,1.0,2.0,1.0,N,236,14,1,NaN,0,0.5,2.00,0,1,13.50,0,0,0',
    '1,2025-01-06 12:00:00,2025-01-06 12:10:00,1.0,2.0,1.0,N,236,15',
]

STRICT_KEPT = {1, 2, 3, 6, 12, 13}
BASIC_KEPT = {1, 2, 3, 9, 10, 12, 13}

# (zone, day) -> trip_count, avg fare, avg tip over rows, avg tip over non-NULL, avg distance, total
STRICT_ZONE_DAY = {
    (48, "2024-12-31"): (1, 20.0, -1.0, -1.0, 4.0, 20.5),
    (132, "2025-01-04"): (2, 45.0, 4.0, 8.0, 11.0, 101.0),
    (161, "2025-01-05"): (2, 8.0, 1.5, 1.5, 1.5, 22.0),
    (None, "2025-01-06"): (1, 12.0, None, None, 3.0, 13.5),
}


def write_file(folder: str, name: str, rows, header: str = HEADER, newline: str = "\n") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(newline.join([header, *rows]))
    return path
