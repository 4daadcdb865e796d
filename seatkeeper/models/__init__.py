"""Models trained on usage data: dormancy risk, seat demand, user segments and prompt topics."""
