WITH slotted AS ${_slotted_messages}, windows AS ${_panes}
SELECT plant_id, slot_start, pane_index, rule_name, score, is_strongest, message FROM ${_alerts}
