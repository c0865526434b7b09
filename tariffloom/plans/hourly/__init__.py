"""Jobs for hourly structures, which map tariff components to the hours they apply in."""
