"""Models trained on ticks and bars. Each saves its fitted parameters and a report to an output folder."""
