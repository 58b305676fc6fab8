"""Comfort class of a weather reading.

The index is a label, not a scale: the first rule that holds wins, and a
comparison with NULL is not true, so NULL rain falls through to class 4.

Rules, in order, on rain (mm), humidity (%) and temp (F):
  3  rain > 20
  3  rain > 10 and rain <= 20
  1  rain <= 10 and humidity > 80 and temp > 85
  2  rain <= 10 and humidity < 40 and 60 <= temp <= 75
  4  anything else
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def comfort_index(temp: Column | str = "temp", humidity: Column | str = "humidity",
                  rain: Column | str = "rain") -> Column:
    t = F.col(temp) if isinstance(temp, str) else temp
    h = F.col(humidity) if isinstance(humidity, str) else humidity
    r = F.col(rain) if isinstance(rain, str) else rain
    return (F.when(r > 20, F.lit(3))
            .when((r > 10) & (r <= 20), F.lit(3))
            .when((r <= 10) & (h > 80) & (t > 85), F.lit(1))
            .when((r <= 10) & (h < 40) & t.between(60, 75), F.lit(2))
            .otherwise(F.lit(4))).cast("int")
