-- For windows(...): scores by the default model and rules.
WITH rule_inputs AS ${_default_inputs}
FROM ${_rule_scores}
