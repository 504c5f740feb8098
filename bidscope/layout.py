"""The typed ad-bidding log: its 85 columns and the device-ID priority.

Every job reads the log by column name; ingest alone relies on the column
positions, because a raw log line carries its fields in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of one log line, in line order, with their stored types.
LOG_COLUMNS: list[tuple[str, str]] = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

LOG_COLUMN_COUNT = len(LOG_COLUMNS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in LOG_COLUMNS])

NUMERIC_COLUMNS: list[tuple[str, str]] = [(n, t) for n, t in LOG_COLUMNS if t != "string"]

# Device-ID columns in priority order with the prefix that marks each one in a user ID.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"),
    ("mac", "MC"),
    ("openudid", "OD"),
    ("androidid", "AD"),
    ("idfa", "ID"),
    ("imeimd5", "IMM"),
    ("macmd5", "MCM"),
    ("openudidmd5", "ODM"),
    ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"),
    ("macsha1", "MCS"),
    ("openudidsha1", "ODS"),
    ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]
