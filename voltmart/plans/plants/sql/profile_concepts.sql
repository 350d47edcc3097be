311, 312, 313, 314, 744, 783, 803, 844, 845, 846, 847, 848, 849, 850, 851,
1418, 1460, 1580, 1629, 1630, 1631, 1632, 1633, 1635, 1790, 1791, 1804, 1805, 2897
