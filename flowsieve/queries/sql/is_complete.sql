-- A condition: every required measure is a finite number.
coalesce(
    isfinite(source_ip) AND isfinite(destination_ip) AND isfinite(protocol)
    AND isfinite(bytes_sent) AND isfinite(bytes_received) AND isfinite(packets_sent)
    AND isfinite(packets_received) AND isfinite(duration),
    false
)
