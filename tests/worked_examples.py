"""Three small feed snapshots with synthetic counts and hand-computed expected panels."""

# Covers a country alias, a downward correction, a missing value, null coordinates
# and unmatched recovered rows.
ALIGNED_DATES_CSVS = {
    "confirmed": """\
Province/State,Country/Region,Lat,Long,2/8/20,2/9/20,2/10/20
Hubei,China,30.9756,112.2707,10,15,27
, Azerbaijan,40.1431,47.5769,0,3,2
,"Korea, South",36.0,128.0,4,,9
Ontario,Canada,51.2538,-85.3232,1,1,5
Unknown,China,,,2,5,6
,Syria,34.802075,38.996815,1,2,4
""",
    "deaths": """\
Province/State,Country/Region,Lat,Long,2/8/20,2/9/20,2/10/20
Hubei,China,30.9756,112.2707,1,1,4
, Azerbaijan,40.1431,47.5769,0,0,1
,"Korea, South",36.0,128.0,0,1,1
Ontario,Canada,51.2538,-85.3232,0,0,2
Unknown,China,,,0,1,1
,Syria,34.802075,38.996815,0,0,0
""",
    "recovered": """\
Province/State,Country/Region,Lat,Long,2/8/20,2/9/20,2/10/20
,Azerbaijan,40.1431,47.5769,0,1,2
,Canada,56.1304,-106.3468,0,1,3
Hubei,China,30.9756,112.2707,2,6,7
,"Korea, South",36,128,1,1,3
Unknown,China,,,1,2,4
,Syria,34.8021,38.9968,0,1,1
""",
    "panel": """\
Hubei,China,30.9756,112.2707,2020-02-08,0,0,10,1,2
Hubei,China,30.9756,112.2707,2020-02-09,0,1,5,0,4
Hubei,China,30.9756,112.2707,2020-02-10,0,2,12,3,1
Not defined,Azerbaijan,40.1431,47.5769,2020-02-08,1,3,0,0,0
Not defined,Azerbaijan,40.1431,47.5769,2020-02-09,1,4,3,0,1
Not defined,Azerbaijan,40.1431,47.5769,2020-02-10,1,5,-1,1,1
Not defined,"Korea, South",36.0,128.0,2020-02-08,2,6,4,0,1
Not defined,"Korea, South",36.0,128.0,2020-02-09,2,7,,1,0
Not defined,"Korea, South",36.0,128.0,2020-02-10,2,8,9,0,2
Ontario,Canada,51.2538,-85.3232,2020-02-08,3,9,1,0,
Ontario,Canada,51.2538,-85.3232,2020-02-09,3,10,0,0,
Ontario,Canada,51.2538,-85.3232,2020-02-10,3,11,4,2,
Unknown,China,,,2020-02-08,4,12,2,0,1
Unknown,China,,,2020-02-09,4,13,5,1,2
Unknown,China,,,2020-02-10,4,14,6,1,4
Not defined,Syria,34.802075,38.996815,2020-02-08,5,15,1,0,
Not defined,Syria,34.802075,38.996815,2020-02-09,5,16,1,0,
Not defined,Syria,34.802075,38.996815,2020-02-10,5,17,2,0,
""",
}

# Deaths has an extra date column, so the positional join misaligns its values
# and leaves two unmatched rows.
MISMATCHED_DATE_COLUMNS_CSVS = {
    "confirmed": """\
Province/State,Country/Region,Lat,Long,3/1/20,3/2/20
,A,1,1,1,3
,B,2,2,10,30
""",
    "deaths": """\
Province/State,Country/Region,Lat,Long,3/1/20,3/2/20,3/3/20
,A,1,1,1,2,4
,B,2,2,10,20,40
""",
    "recovered": """\
Province/State,Country/Region,Lat,Long,3/2/20
,A,1,1,5
,B,2,2,7
""",
    "panel": """\
Not defined,A,1,1,2020-03-01,0,0,1,1,
Not defined,A,1,1,2020-03-02,0,1,2,1,5
Not defined,B,2,2,2020-03-01,1,2,10,4,
Not defined,B,2,2,2020-03-02,1,3,20,6,7
Not defined,,,,,,4,,20,
Not defined,,,,,,5,,40,
""",
}

# Covers out-of-order date columns, a non-date column and a duplicate place in recovered.
DUPLICATE_RECOVERED_CSVS = {
    "confirmed": """\
Province/State,Country/Region,Lat,Long,3/2/20,3/1/20,notes
,A,1,1,5,2,9
""",
    "deaths": """\
Province/State,Country/Region,Lat,Long,3/2/20,3/1/20,notes
,A,1,1,1,0,3
""",
    "recovered": """\
Province/State,Country/Region,Lat,Long,3/2/20,notes
,A,1,1,1,4
,A,1,1,3,8
""",
    "panel": """\
Not defined,A,1,1,2020-03-02,0,0,5,1,1
Not defined,A,1,1,2020-03-02,0,1,0,0,2
Not defined,A,1,1,2020-03-01,0,2,-3,-1,
Not defined,A,1,1,,0,3,7,3,4
Not defined,A,1,1,,0,4,0,0,4
""",
}
