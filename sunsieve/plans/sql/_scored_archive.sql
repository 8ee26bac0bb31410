WITH windows AS ${window_metrics}
SELECT *, slot_start + INTERVAL 450 SECOND AS midpoint FROM ${_scored}
