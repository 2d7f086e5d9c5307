-- Everything that earlier loads left.
SELECT * FROM risk.scenario_pnl
