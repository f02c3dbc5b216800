2 * 6371008.7714 * asin(least(1, sqrt(abs(
    pow(sin(radians(b.location.lat - a.location.lat) / 2), 2)
    + cos(radians(a.location.lat)) * cos(radians(b.location.lat))
        * pow(sin(radians(b.location.lon - a.location.lon) / 2), 2)))))
