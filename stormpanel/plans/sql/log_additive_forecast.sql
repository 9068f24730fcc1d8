-- Weekday mean × clipped momentum × exp(sum of median log residuals per weather bucket), for 2022 days.
WITH {panel_ctes},
{logadd_ctes}
SELECT * FROM logadd
