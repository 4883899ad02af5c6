SELECT own.platform_number, own.cycle_number, own.surface_temp,
    count(peer.surface_temp) AS n_peers,
    avg(peer.surface_temp) AS peer_temp,
    own.surface_temp - avg(peer.surface_temp) AS anomaly
FROM surface_fixes own LEFT JOIN surface_fixes peer
    ON floor(peer.map_lat / 5) = floor(own.map_lat / 5)
        AND floor(peer.map_lon / 5) = floor(own.map_lon / 5)
    AND peer.month = own.month AND peer.platform_number <> own.platform_number
GROUP BY 1, 2, 3
