-- A condition: the flow passes cleaning.
{{is_complete}} AND abs(protocol) <= 3
